"""Random sampling of weighted rows, where each row represents several identical records."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_EXPLODED_COPIES = 32


def sample_copies(
    df: DataFrame, copies_col: str, rate_col: str, seed: int
) -> DataFrame:
    """Sample each copy of a row independently with probability `rate_col`, setting `copies_col` to the sampled count.

    Rows with few copies are exploded and Bernoulli sampled. The rest use a single binomial draw, which has the same
    distribution at a cost that does not grow with the number of copies.
    """

    @F.pandas_udf("bigint")
    def binomial(
        trials: pd.Series, probabilities: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        return pd.Series(
            np.random.default_rng(seeds.head(1).tolist()).binomial(
                trials, probabilities
            )
        )

    should_explode = F.col(copies_col) <= _MAX_EXPLODED_COPIES
    ones = F.array_repeat(
        F.lit(1), F.when(should_explode, F.col(copies_col)).cast("int")
    )
    exploded = df.where(should_explode).withColumn(copies_col, F.explode(ones))
    sampled_count = binomial(copies_col, rate_col, F.floor(F.rand(seed) * 2**53))
    return (
        df.where(~should_explode)
        .withColumn(copies_col, sampled_count)
        .union(exploded.where(F.rand(seed) < F.col(rate_col)))
    )
