"""Removing boilerplate: the lines that are spread over many sites. Built-in functions only.

A line's sites are counted with a HyperLogLog sketch, which has a fixed size however common the line is and merges
within tasks, across them and across crawls. Only lines whose estimate is near the threshold are counted exactly.

Lines end at line feeds and are compared by a 64-bit hash, without their outer white space. Blank lines are never
boilerplate. A null site is no site: such a document adds to no line's spread, but loses boilerplate like any other.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.copies import copy_groups
from tillroll.llm.rows import (
    WORD_PATTERN,
    document_key,
    join_lookup_table,
    evaluate_once,
    materialize_with_cleanup,
    unpack_row,
)
from tillroll.operators.prefilter import prefilter_by_keys
from tillroll.operators.skew import salted_join
from tillroll.scratch import keeping_only_result

MIN_SITES = 10

# Sketches of 2 ** 12 registers have a standard error of 1.6%. An estimate is trusted beyond twelve times that.
_HLL_PRECISION = 12
_HLL_ERROR_MARGIN = 0.2


def remove_boilerplate(
    documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Each row, with the lines that at least `min_sites` sites share taken out of `text`, and `removed_lines`.

    Other lines stay exactly as they are, also if they repeat within a text or a site. A null text stays null, and a
    text of nothing but boilerplate becomes empty. Rows with null or repeated ids are all kept, and an empty table stays
    empty. Other columns pass through, except that `removed_lines` replaces one of that name.
    """
    return unpack_row(
        _strip_boilerplate_lines(documents, site, min_sites), "text", "removed_lines"
    )


def drop_boilerplate(
    documents: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    copy_threshold: float | None = None,
) -> DataFrame:
    """As `remove_boilerplate`, but with no column added, and without the rows that it leaves blank.

    By sites alone, a much copied text is all boilerplate. With a `copy_threshold`, a line must also be in `min_sites`
    different texts, where exact copies and the `copy_groups` at that similarity count as one. Such a text then stays
    in all its copies, for near-duplicate removal to keep one, and loses only the lines that other texts have too.
    """
    cleaned = _strip_boilerplate_lines(documents, site, min_sites, copy_threshold)
    return unpack_row(
        cleaned.where(
            (F.col("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
        ),
        "text",
    )


def build_line_sketches(documents: DataFrame, site: str = "source") -> DataFrame:
    """For each `line_hash`, a `sketch` of the sites that have the line. Keep them to follow a spread over crawls."""
    return _aggregate_site_sketches(_explode_line_hashes(documents, site))


def merge_line_sketches(*tables: DataFrame) -> DataFrame:
    """The `line_sketches` of several corpora together."""
    return (
        reduce(DataFrame.unionByName, tables)
        .groupBy("line_hash")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def _strip_boilerplate_lines(
    documents: DataFrame, site: str, min_sites: int, copy_threshold: float | None = None
) -> DataFrame:
    """Each document as `row`, beside its new `text` and its number of `removed_lines`."""
    places = _find_boilerplate_positions(documents, site, min_sites, copy_threshold)
    matched = join_lookup_table(documents, document_key(), places, sparse=True)
    text = F.when(F.isnull("places"), F.col("row.text")).otherwise(
        _remove_lines_at("row.text", "places")
    )
    return matched.withColumns(
        {"text": text, "removed_lines": F.coalesce(F.array_size("places"), F.lit(0))}
    )


@keeping_only_result
def _find_boilerplate_positions(
    documents: DataFrame, site: str, min_sites: int, copy_threshold: float | None
) -> DataFrame:
    """For the `key` of each document with boilerplate, the `places` of those lines."""
    if min_sites < 1:
        raise ValueError(
            f"A line must be on at least one site to be boilerplate, not {min_sites}."
        )
    lines = materialize_with_cleanup(_explode_line_hashes(documents, site))
    widespread = materialize_with_cleanup(_find_cross_site_lines(lines, min_sites))
    boilerplate = salted_join(lines.drop("site"), widespread, "line_hash", "left_semi")
    if copy_threshold is not None:
        suspects = materialize_with_cleanup(boilerplate)
        confirmed = _find_common_line_hashes(
            suspects, documents, min_sites, copy_threshold
        )
        boilerplate = salted_join(suspects, confirmed, "line_hash", "left_semi")
    return boilerplate.groupBy("key").agg(F.collect_set("place").alias("places"))


def _explode_line_hashes(documents: DataFrame, site: str) -> DataFrame:
    site_hash = F.when(F.isnotnull(site), F.xxhash64(site)).alias("site")
    lines = documents.select(document_key().alias("key"), site_hash, "text")
    lines = lines.select(
        "key", "site", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    content = F.btrim("line", F.lit(" \t\v\f\r"))
    return lines.where(content != "").select(
        "key", "site", "place", F.xxhash64(content).alias("line_hash")
    )


def _aggregate_site_sketches(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line_hash").agg(
        F.hll_sketch_agg("site", _HLL_PRECISION).alias("sketch")
    )


def _find_cross_site_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The `line_hash` of each line on at least `min_sites` sites."""
    spreads = _aggregate_site_sketches(lines).select(
        "line_hash", F.hll_sketch_estimate("sketch").alias("sites")
    )
    contenders = materialize_with_cleanup(
        spreads.where(F.col("sites") >= min_sites * (1 - _HLL_ERROR_MARGIN))
    )
    is_clear = F.col("sites") > min_sites * (1 + _HLL_ERROR_MARGIN)
    near = salted_join(
        lines.select("line_hash", "site"),
        contenders.where(~is_clear),
        "line_hash",
        "left_semi",
    )
    counted = near.groupBy("line_hash").agg(F.count_distinct("site").alias("sites"))
    return (
        contenders.where(is_clear)
        .unionByName(counted.where(F.col("sites") >= min_sites))
        .select("line_hash")
    )


@keeping_only_result
def _find_common_line_hashes(
    lines: DataFrame, documents: DataFrame, min_texts: int, copy_threshold: float
) -> DataFrame:
    """The `line_hash` of each of these lines that at least `min_texts` texts have, not counting their copies."""
    held = lines.select("line_hash", "place", F.col("key.text_hash").alias("node"))
    places = materialize_with_cleanup(
        held.groupBy("node").agg(F.collect_set("place").alias("places"))
    )
    texts = documents.select(document_key()["text_hash"].alias("node"), "text")
    # Copies merge within each task before the one shuffle, so the join meets no hot key.
    holders = prefilter_by_keys(texts, "node", places).groupBy("node")
    distinct = holders.agg(
        F.count("*").alias("copies"), F.first("text").alias("text")
    ).join(places, "node")
    groups = copy_groups(
        materialize_with_cleanup(distinct).withColumn(
            "rest", _remove_lines_at("text", "places")
        ),
        copy_threshold,
    )
    grouped = salted_join(held.drop("place"), groups, "node", "left")
    counted = grouped.groupBy("line_hash").agg(
        F.count_distinct(F.coalesce("leader", "node")).alias("texts")
    )
    return counted.where(F.col("texts") >= min_texts).select("line_hash")


def _remove_lines_at(text: str, places: str) -> Column:
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(kept, lambda place: lines[place]), "\n")

    return evaluate_once(F.split(text, "\n"), rest)
