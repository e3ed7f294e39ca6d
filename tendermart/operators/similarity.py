"""An exact self-join on the Jaccard similarity of token sets.

With tokens sorted by ascending frequency, two similar sets must share a token in their prefixes
(prefix filtering; Xiao, Wang, Lin and Yu, WWW 2008). Sets are therefore compared only within the
buckets of their rarest tokens. At scale even those buckets become skewed, so an oversized bucket
is recursively split on the next token its sets must share, as long as that keeps shrinking it.
Buckets that remain large contain highly similar sets and are salted across tasks. No candidate
pair is dropped.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import MAX_SALTS, lookup_join, union_all
from tendermart.sources.scratch import ScratchDir

BUCKET_SIZE = 256


def _sort_tokens_by_frequency(sets: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Sort each set's tokens rarest first, and add its size, a numeric id and a 64-bit bitmap."""
    set_tokens = sets.selectExpr("id", "explode_outer(tokens) AS token").dropna()
    frequencies = scratch.stage(set_tokens.groupBy("token").count())
    return scratch.stage(
        lookup_join(set_tokens, frequencies, "token", spread_by="id")
        .groupBy("id")
        .agg(
            F.expr("sort_array(collect_list(struct(count, token))).token AS tokens"),
            F.expr("int(count(*)) AS size"),
            F.expr("bit_or(shiftleft(1L, pmod(hash(token), 64))) AS bitmap"),
        )
        .withColumn("number", F.monotonically_increasing_id())
    )


def _build_prefix_buckets(
    sorted_sets: DataFrame, threshold: Fraction, bucket_size: int, scratch: ScratchDir
) -> DataFrame:
    """Assign each set to the prefix buckets used to generate its candidate pairs.

    A bucket is a hash of the first tokens two sets have in common; ``skipped`` counts a set's
    other tokens before the last of those. ``leads`` flags entries that skipped few enough tokens
    to be the smaller set of a pair, and ``before`` counts such entries in the parent bucket.
    ``lanes`` is the number of salt values for the bucket.
    """
    num, denom = threshold.as_integer_ratio()
    max_skip = f"int(size * {denom - num} DIV {denom})"
    max_skip_as_smaller = f"size * {denom - num} DIV {denom + num}"
    entries = sorted_sets.selectExpr(
        "number",
        "size",
        "bitmap",
        "tokens",
        "0L AS bucket",
        "0 AS skipped",
        "bigint(NULL) AS before",
    )
    should_split = (
        f"(leaders > {bucket_size}) IS TRUE AND (leaders > before / 2) IS NOT TRUE"
    )
    final_entries = []
    for depth in count(1):
        skip_limit = f"least({max_skip}, size - {depth})"
        entries = (
            entries.filter(f"skipped <= {skip_limit}")
            .withColumn("skipped", F.expr(f"explode(sequence(skipped, {skip_limit}))"))
            .withColumns(
                {
                    "bucket": F.expr(
                        f"xxhash64(bucket, element_at(tokens, skipped + {depth}))"
                    ),
                    "leads": F.expr(f"skipped <= {max_skip_as_smaller}"),
                }
            )
        )
        oversized_buckets = scratch.stage(
            entries.groupBy("bucket")
            .agg(F.expr("count(*) AS members"), F.expr("count_if(leads) AS leaders"))
            .filter(f"members > {bucket_size}")
        )
        if oversized_buckets.isEmpty():
            return union_all([*final_entries, entries.selectExpr("*", "1 AS lanes")])
        flagged = scratch.stage(
            lookup_join(
                entries, oversized_buckets, "bucket", spread_by="number"
            ).selectExpr(
                "*",
                f"int(least(ceil(coalesce(members, 1) / {bucket_size}), {MAX_SALTS})) AS lanes",
                f"{should_split} AS split",
            )
        )
        # Very small sets may share no further token, so keep them in the parent bucket as well.
        final_entries.append(
            flagged.filter(f"NOT split OR size - {max_skip} <= {depth}")
        )
        to_split = flagged.filter("split").withColumn("before", F.col("leaders"))
        entries = to_split.select(entries.columns)


def similar_pairs(
    sets: DataFrame, min_similarity: float, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return all pairs ``id_a < id_b`` whose Jaccard ``similarity`` is at least ``min_similarity``.

    ``sets`` must have a unique ``id`` and an array of distinct ``tokens``. ``bucket_size`` only
    affects performance, not the result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"a similarity lies above 0 and up to 1, not at {min_similarity}"
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000)
    num, denom = threshold.as_integer_ratio()
    scratch = ScratchDir(sets.sparkSession)
    sorted_sets = _sort_tokens_by_frequency(sets, scratch)
    entries = _build_prefix_buckets(sorted_sets, threshold, bucket_size, scratch)

    def alias_columns(suffix: str) -> list[str]:
        return [
            f"{name} AS {name}_{suffix}"
            for name in ("number", "size", "bitmap", "skipped")
        ]

    smaller = entries.filter("leads").selectExpr(
        "bucket", "explode(sequence(0, lanes - 1)) AS lane", *alias_columns("a")
    )
    larger = entries.selectExpr(
        "bucket", "pmod(hash(number), lanes) AS lane", *alias_columns("b")
    )
    # Upper bound on a pair's overlap, from the positional and bitmap filters.
    max_overlap = """least(size_a - skipped_a, size_b - skipped_b,
        (size_a + size_b - bit_count(bitmap_a ^ bitmap_b)) DIV 2)"""

    def meets_threshold(overlap: str) -> str:
        return f"{overlap} * {denom + num} >= (size_a + size_b) * {num}"

    candidates = scratch.stage(
        larger.join(smaller, ["bucket", "lane"])
        .filter(meets_threshold(max_overlap))
        .filter("size_a < size_b OR (size_a = size_b AND number_a < number_b)")
        .select("number_a", "number_b")
        .distinct()
    )
    # These joins can be skewed: one set may appear in a large share of the candidate pairs.
    for side, other in ("ab", "ba"):
        aliases = (f"{name} AS {name}_{side}" for name in ("number", "size", "tokens"))
        lookup = sorted_sets.selectExpr(f"id AS {side}", *aliases)
        candidates = lookup_join(
            candidates, lookup, f"number_{side}", f"number_{other}", "inner"
        )
    return (
        candidates.withColumn(
            "overlap", F.expr("size(array_intersect(tokens_a, tokens_b))")
        )
        .filter(meets_threshold("overlap"))
        .selectExpr(
            "least(a, b) AS id_a",
            "greatest(a, b) AS id_b",
            "overlap / (size_a + size_b - overlap) AS similarity",
        )
    )
