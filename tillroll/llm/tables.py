"""Corpus tables, each stored in a data directory as `<name>.parquet`: a single file or a directory of part files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.files import join_path, literal_path
from tillroll.session import get_max_partition_bytes, estimate_size_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, which is expected to have at least the columns listed for it in `SCHEMAS`.

    The corpus operators are CPU-intensive, so a small table with too few files to use all cores is repartitioned.
    """
    df = spark.read.parquet(literal_path(join_path(data_dir, f"{name}.parquet")))
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        estimate_size_bytes(df) < num_cores * get_max_partition_bytes(spark)
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if is_small else df


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
