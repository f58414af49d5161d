"""Resampling of corpus sources to target mixture weights, with word-level precision.

Each source is repeated in full as many times as fits its target. To fill the remaining budget,
documents are stratified by exact size, a knapsack solver sets a quota for each stratum, and the
documents with the lowest seeded hashes are selected. The result is a small lookup table with one
hash cutoff per source and size, which is joined back to the documents.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import constant_array, quoted
from holdfast.llm.knapsack import select_counts_for_budget
from holdfast.operators.frames import unique_column_name
from holdfast.operators.joins import lookup_join
from holdfast.operators.ranges import running_counts
from holdfast.workspace import checkpoint

# Adds a ``weight`` column to a DataFrame with one row per ``source_key``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    pairs = [
        (_source_key(F.lit(name)), F.lit(float(weight)))
        for name, weight in weights.items()
    ]
    mapped_weight = F.create_map(*(col for pair in pairs for col in pair))[
        F.col("source_key")
    ]
    return lambda df: df.withColumn(
        "weight", F.coalesce(mapped_weight, F.lit(default_weight))
    )


def cycling_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        aggregations = {"sources": F.count("*"), "source_size": F.sum("source_size")}
        cycle_index = (F.col("sources_so_far") - 1) % len(cycle)
        ranked = running_counts(sources, [], "source_key", aggregations)
        return ranked.withColumn("weight", constant_array(cycle, "double")[cycle_index])

    return assign_weights


def with_copy_counts(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    name: str = "mix",
) -> DataFrame:
    """Add or replace ``name``: a struct of ``size``, ``source_size``, ``target`` and ``copies``.

    The budget is ``budget_share`` of the total size, allocated to sources by weight. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed. A null
    ``source`` is treated as a separate source, and a null size as 0. Documents of size 0 are
    included only in full passes over their source. Rows with the same ``doc_id`` (including null),
    source and size are all counted and get the same number of copies. Empty input produces empty
    output. The result depends on the seed, but not on partitioning or row order.
    """
    size = F.coalesce(size.cast("long"), F.lit(0))
    source_key = _source_key(F.col("source"))
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    hashed = checkpoint(
        docs.select(source_key, size, doc_hash).toDF("source_key", "size", "draw")
    )
    strata = checkpoint(hashed.groupBy("source_key", "size").count())
    sources = strata.groupBy("source_key").agg(
        F.expr("sum(size * count) AS source_size")
    )
    targets = _compute_source_targets(
        checkpoint(weights(sources)), budget_share, max_copies
    )
    quotas = checkpoint(
        _compute_stratum_quotas(lookup_join(strata, targets, "source_key"), seed)
    )

    stratum_col = unique_column_name("stratum", docs)
    rule_col = unique_column_name("rule", docs)
    rules = quotas.join(
        _compute_sampling_cutoffs(hashed, quotas), "stratum", "left"
    ).select(
        F.col("stratum").alias(stratum_col),
        F.struct("size", "source_size", "target", "passes", "cut_off").alias(rule_col),
    )
    joined = lookup_join(
        docs.withColumn(stratum_col, _stratum(source_key, size)), rules, stratum_col
    )
    rule = F.col(rule_col)
    copies = rule.passes + F.when(doc_hash <= rule.cut_off, 1).otherwise(0)
    size_fields = (
        rule[field].alias(field) for field in ("size", "source_size", "target")
    )
    mix = F.struct(*size_fields, copies.alias("copies"))
    return (
        joined.select(*map(quoted, docs.columns), rule_col)
        .withColumn(name, mix)
        .drop(rule_col)
    )


def resample_by_source(
    docs: DataFrame, size: Column, weights: Weights, **options
) -> DataFrame:
    """Repeat each row of ``docs`` the number of times computed by ``with_copy_counts``."""
    mix_col = unique_column_name("mix", docs)
    exploded_copies = F.explode(
        F.array_repeat(F.lit(0), F.col(mix_col).copies.cast("int"))
    )
    docs_with_counts = with_copy_counts(docs, size, weights, name=mix_col, **options)
    return docs_with_counts.withColumn(mix_col, exploded_copies).drop(mix_col)


def _source_key(source: Column) -> Column:
    """Build a non-null key that preserves the sort order of source names, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("-"))


def _stratum(source_key: Column, size: Column) -> Column:
    return F.concat_ws(" ", size, source_key)


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by raising the words per unit weight until no more sources are capped."""
    cap = max_copies * F.col("source_size")
    rate = 0.0
    prev_num_capped = -1
    while True:
        is_capped = rate * F.col("weight") > cap
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            target = F.least(rate * F.col("weight"), cap).alias("target")
            return sources.select("source_key", "source_size", target)
        rate = max(rate, (budget_share * total_size - capped_size) / uncapped_weight)
        prev_num_capped = num_capped


def _compute_stratum_quotas(strata: DataFrame, seed: int) -> DataFrame:
    """Compute each stratum's full ``passes`` and the ``quota`` of documents given an extra copy.

    Each source's task receives one row per distinct size: fewer than sqrt(2n) + 1 rows for n words.
    """

    def allocate_quotas(source: pa.Table) -> pa.Table:
        sizes = np.asarray(source["size"])
        counts = np.asarray(source["count"])
        source_size = source["source_size"][0].as_py()
        target = source["target"][0].as_py()
        passes, remainder = divmod(round(target), max(1, source_size))
        quotas = np.zeros_like(counts)
        has_words = sizes > 0
        if remainder:
            quotas[has_words] = select_counts_for_budget(
                sizes[has_words], counts[has_words], remainder, seed
            )
        passthrough = {
            col: source[col] for col in ("stratum", "size", "source_size", "target")
        }
        return pa.table(
            passthrough | {"passes": np.full(len(sizes), passes), "quota": quotas}
        )

    schema = "stratum string, size long, source_size long, target double, passes long, quota long"
    keyed = strata.withColumn("stratum", _stratum(F.col("source_key"), F.col("size")))
    return keyed.groupBy("source_key").applyInArrow(allocate_quotas, schema)


def _compute_sampling_cutoffs(hashed: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the highest selected hash for each stratum with a non-zero quota."""
    keyed = hashed.select(
        _stratum(F.col("source_key"), F.col("size")).alias("stratum"), "draw"
    )
    ranked = running_counts(keyed, ["stratum"], "draw", {"rows": F.count("*")})
    with_quota = lookup_join(ranked, quotas.select("stratum", "quota"), "stratum")
    selected = with_quota.filter("rows_so_far - rows / 2 < quota")
    return selected.groupBy("stratum").agg(F.max("draw").alias("cut_off"))
