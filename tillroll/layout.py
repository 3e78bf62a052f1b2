"""File names, column names and status values used by source systems."""

# File names within a landing folder. The orders file names are listed in order of preference.
CUSTOMERS_FILE = "Customers.csv"
ORDERS_FILES = ("Orders.csv", "Order.csv")

# Mappings from the standard CSV headers, with the source's spelling, to table column names.
CUSTOMER_FIELDS = {
    "Id": "id",
    "Full_Name": "full_name",
    "Address": "address",
    "age": "age",
    "gender": "gender",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Email_Adress": "email_adress",
}
ORDER_FIELDS = {
    "Id": "id",
    "Order_Datetime": "order_datetime",
    "Order_Status": "order_status",
    "Order_Total": "order_total",
    "Items": "item",
    "Total_sales": "total_sales",
    "Order_Count": "order_count",
    "Rating": "rating",
    "Average_Rating": "average_rating",
}

CUSTOMER_HEADER = tuple(CUSTOMER_FIELDS)
CUSTOMER_COLUMNS = tuple(CUSTOMER_FIELDS.values())
ORDER_HEADER = tuple(ORDER_FIELDS)
ORDER_COLUMNS = tuple(ORDER_FIELDS.values())

# Sort key that orders customer updates from earliest to latest.
UPDATE_SORT_COLUMNS = ("received_at", "delivery_id", "line_no")

# The first column whose name contains this substring is the join key. For orders, it holds the customer ID.
JOIN_KEY_MARKER = "Id"

# The only status excluded from reports. It must match exactly.
CANCELLED = "CANCELLED"

# Fallback label for an age bucket, month or product that cannot be determined.
UNKNOWN = "unknown"
