"""Process a backlog of landing folders, stored as a table with one row per file containing its full text.

All folders and files are processed together in a few Spark jobs rather than sequentially.
"""
