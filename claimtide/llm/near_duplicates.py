"""An exact Jaccard self-join on word shingles, with adaptive prefix filtering.

With every set sorted by ascending shingle frequency, two similar sets share a shingle within short
prefixes. If both prefixes are extended by k, they must share k more (Wang, Li and Feng, "Can we
beat the prefix filtering?", 2012). Each set uses the prefix length with the lowest estimated cost.

Identical sets are deduplicated before the join. Candidate sets are grouped into *blocks*, large
blocks are split into tiles of bounded size, and each tile emits its connectivity instead of all
matching pairs. Highly similar sets in a large block skip pairwise comparison with each other; see
`cliques`. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.batches import make_text_udf
from claimtide.llm.cliques import build_clique_links, near_the_centre, near_the_hub
from claimtide.llm.columns import let, text_or_empty, array_sum, expand_struct
from claimtide.llm.shingles import to_list_array, link_tile, shingle_sets
from claimtide.operators.graphs import connected_components
from claimtide.operators.skew import find_hot_keys, salted_lookup_join
from claimtide.operators.versions import first_per_group
from claimtide.session import preferring, materialize_as_table

# Upper bound on the number of prefix matches that a set can require of a candidate.
MAX_LEVEL = 6
# The cost of verifying a candidate, per shingle, relative to that of reading one index entry.
_VERIFY_COST = 0.125
# Shingles in at most this many sets are matched by id, so chance matches don't shuffle whole sets.
_RARE_SHINGLE_THRESHOLD = 8
# Maximum number of sets per slice, regardless of their size.
_SETS_PER_SLICE = 1024
# Shingling uses about 20 times a text's size in memory, so keep batches small.
_TEXT_BYTES = 512 << 10
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
_SHINGLE_SET_SCHEMA = "struct<key: binary, shingles: array<long>>"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    text: str = "text",
    doc_id: str = "doc_id",
    slice_shingles: int = 1 << 19,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of `threshold` or more.

    Returns one row per input row, with `doc_id`, `n_shingles`, `component_id` (the smallest id in
    its connected component) and `n_links` (the number of other rows directly linked to it). Other
    input columns are ignored.

    Null and empty texts are never linked. Duplicate rows link to each other, and rows that share
    an id are each compared by their own text. A null id links like any other, but becomes the
    component id only if all ids in the component are null. Empty input returns no rows. Each task
    compares two slices of about `slice_shingles` shingles at a time, or two sets if they are larger.
    """
    texts = _select_keyed_texts(docs, text, doc_id)
    grouped = _group_similar_texts(
        texts, shingle_words, threshold, slice_shingles, near_the_centre
    )
    return grouped.select(
        F.col("name.id").alias(doc_id),
        F.col("size").cast("long").alias("n_shingles"),
        F.col("component.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    text: str = "text",
    doc_id: str = "doc_id",
    slice_shingles: int = 1 << 19,
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, with all columns.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    texts = _select_keyed_texts(docs, text, doc_id)
    grouped = _group_similar_texts(
        texts, shingle_words, threshold, slice_shingles, near_the_hub
    )
    canonical_keys = grouped.where(F.col("name") == F.col("component")).select("name")
    keyed_docs = docs.select(
        _document_key(F.col(doc_id), text_or_empty(text)), F.struct("*").alias("row")
    )
    tiebreaker = F.to_json(F.col("row").dropFields(text))
    deduplicated = first_per_group(keyed_docs, ["name"], [tiebreaker])
    return deduplicated.join(canonical_keys.distinct(), "name", "left_semi").select(
        "row.*"
    )


def _select_keyed_texts(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    return docs.select(
        _document_key(F.col(doc_id), text_or_empty(text)),
        text_or_empty(text).alias("text"),
    )


def _group_similar_texts(
    texts: DataFrame,
    shingle_words: int,
    min_similarity: float,
    slice_shingles: int,
    clique_filter: Callable[[DataFrame, Fraction], DataFrame],
) -> DataFrame:
    """Return each row's `name`, `size`, `n_links` and `component` (its smallest document key).

    All sets that `clique_filter` accepts into a clique are treated as linked to each other.
    """
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and shingles need a word"
        )
    with preferring(texts.sparkSession, _SMALL_BATCH_CONF):
        doc_sets = materialize_as_table(
            _build_shingle_sets(texts, shingle_words, threshold), "shingle-sets"
        )
    distinct_sets = doc_sets.groupBy("key").agg(
        F.min("name").alias("name"),
        F.count("*").alias("copies"),
        F.first("shingles", ignorenulls=True).alias("shingles"),
    )
    sets = materialize_as_table(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()),
        "distinct-sets",
    )

    sorted_sets = materialize_as_table(
        _sort_shingles_by_frequency(
            sets.where(F.col("shingles").isNotNull()), threshold
        ),
        "prefixes",
    )
    sorted_sets = sorted_sets.join(sets.select("node", "name", "copies"), "node")
    doc_key_type = sets.schema["name"].dataType.simpleString()
    blocks = materialize_as_table(_assign_blocks(sorted_sets, threshold), "blocks")
    clique_candidates = materialize_as_table(
        _find_clique_candidates(sorted_sets, blocks, slice_shingles), "crowds"
    )
    cliques = materialize_as_table(
        clique_filter(clique_candidates, threshold).drop("shingles"), "cliques"
    )
    links = (
        _build_tiles(sorted_sets, blocks, cliques, slice_shingles)
        .groupBy("block", "left", "right")
        .applyInArrow(
            lambda tile: link_tile(tile, threshold),
            f"source {doc_key_type}, target {doc_key_type}, n_links long",
        )
    )
    links = materialize_as_table(
        links.unionByName(build_clique_links(cliques)), "links"
    )

    link_counts = links.groupBy(F.col("source").alias("first")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = connected_components(links).withColumnRenamed("node", "first")
    set_results = (
        sets.select("key", "copies", F.col("name").alias("first"))
        .join(link_counts, "first", "left")
        .join(components, "first", "left")
    )
    is_empty = F.col("size") == 0
    n_links = F.zeroifnull("n_links") + F.col("copies") - 1
    return salted_lookup_join(doc_sets.drop("shingles"), set_results, ["key"]).select(
        "name",
        "size",
        F.when(is_empty, F.col("name"))
        .otherwise(F.coalesce("component", "first"))
        .alias("component"),
        F.when(is_empty, 0).otherwise(n_links).alias("n_links"),
    )


def _document_key(doc_id: Column, text: Column) -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes texts that share an id."""
    fields = (
        doc_id.isNull().alias("missing"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("owner"),
    )
    return F.struct(*fields).alias("name")


def _max_missing_shingles(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.call_function(
        "div", size.cast("long") * (denominator - numerator), F.lit(denominator)
    ).cast("int")


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each text's `name` with the `key`, `size` and `shingles` of its shingle set.

    `shingles` is null if the prefix is guaranteed to contain only shingles unique to that text.
    """

    def shingle_and_hash(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, shingle_words)
        keys = pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [keys, to_list_array(sets)], ["key", "shingles"]
        )

    shingle_udf = make_text_udf(
        lambda: shingle_and_hash, _SHINGLE_SET_SCHEMA, _TEXT_BYTES
    )
    exclusive_counts = materialize_as_table(
        _count_exclusive_shingles(texts, shingle_words, threshold), "private-shingles"
    )
    texts_with_counts = salted_lookup_join(
        texts.withColumn("owner", F.col("name.owner")), exclusive_counts, ["owner"]
    )
    size = F.size("shingles")
    is_candidate = F.zeroifnull("n_private") <= _max_missing_shingles(size, threshold)
    return expand_struct(texts_with_counts, shingle_udf("text")).select(
        "name",
        "key",
        size.alias("size"),
        F.when(is_candidate, F.col("shingles")).alias("shingles"),
    )


def _count_exclusive_shingles(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute `n_private`, a lower bound on the number of shingles unique to each distinct text.

    Counting a single hash range is enough to prune most texts. An underestimate does not affect
    correctness: that text just goes through the join with all of its shingles.
    """
    hash_limit = np.int64(min(2.5 * (1 - threshold) + 0.01, 0.99) * 2**64 - 2**63)

    def sample_shingles(batch: pa.Array) -> pa.Array:
        return to_list_array(
            [
                hashes[: hashes.searchsorted(hash_limit)]
                for hashes in shingle_sets(batch, shingle_words)
            ]
        )

    shingles = F.explode_outer(
        make_text_udf(lambda: sample_shingles, "array<long>", _TEXT_BYTES)("text")
    )
    shingle_owners = (
        texts.select("name.owner", shingles.alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
    )
    exclusive_shingles = shingle_owners.where(F.col("owner") == F.col("other"))
    return exclusive_shingles.groupBy("owner").agg(
        F.count("shingle").alias("n_private")
    )


def _sort_shingles_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Sort each set's `shingles` rarest first; add `level`, `prefix` length and its `frequencies`."""
    tokens = sets.select("node", F.explode("shingles").alias("shingle"))
    frequencies = tokens.groupBy("shingle").agg(F.count("*").alias("frequency"))
    ranked = (
        salted_lookup_join(tokens, frequencies, ["shingle"], "inner")
        .repartition("node")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias(
                "ranked"
            )
        )
    )
    size = F.size("ranked")
    frequency = F.col("ranked.frequency")
    max_missing = _max_missing_shingles(size, threshold)
    level = let(frequency, lambda freqs: choose_prefix_level(freqs, max_missing))
    prefix_length = max_missing + F.col("level")
    return expand_struct(ranked, F.struct(level.alias("level"))).select(
        "node",
        "level",
        size.alias("size"),
        prefix_length.alias("prefix"),
        F.slice(frequency, 1, prefix_length).alias("frequencies"),
        F.col("ranked.shingle").alias("shingles"),
    )


def choose_prefix_level(frequencies: Column, max_missing: Column) -> Column:
    """Choose `level`, the number of matches required in a prefix of `max_missing + level` shingles.

    A longer prefix means more index entries to read, but each candidate must match `level` of
    them, so at most one entry in `level` leads to a verification.
    """
    size = F.size(frequencies)

    def estimate_cost(level: Column) -> Column:
        n_entries = array_sum(F.slice(frequencies, 1, max_missing + level)) - (
            max_missing + level
        )
        cost = n_entries * (1 + _VERIFY_COST * size / level)
        return F.struct(cost.alias("cost"), level.alias("level"))

    levels = F.sequence(F.lit(1), F.least(size - max_missing, F.lit(MAX_LEVEL)))
    return F.array_min(F.transform(levels, estimate_cost))["level"]


def _assign_blocks(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each `node` to `block`s, with the prefix positions (`entries`) that map to each.

    A shingle's blocking key is the smallest node whose prefix contains it. Near duplicates share
    most of their prefix, so their many shingles map to the same few blocks.
    """
    prefix_entries = F.arrays_zip(
        F.slice("shingles", 1, F.col("prefix")).alias("shingle"), "frequencies"
    )
    n_common = F.size(
        F.filter("frequencies", lambda frequency: frequency > _RARE_SHINGLE_THRESHOLD)
    )
    postings = sorted_sets.select(
        "node",
        "size",
        "level",
        n_common.alias("n_common"),
        prefix_entries.alias("entry"),
    ).select("*", F.posexplode("entry").alias("place", "at"))
    postings = postings.select(
        "node", "size", "level", "n_common", "place", "at.shingle", "at.frequencies"
    )
    frequency = F.col("frequencies")

    # The rarest shingle that two similar sets share is within the minimal prefix of both.
    in_min_prefix = F.col("place") <= _max_missing_shingles(F.col("size"), threshold)
    common_postings = postings.where(
        (frequency > _RARE_SHINGLE_THRESHOLD) & in_min_prefix
    )
    block_keys = common_postings.groupBy("shingle").agg(
        F.min("node").alias("block"), F.count("*").alias("n")
    )
    common_candidates = salted_lookup_join(
        common_postings, block_keys.where("n > 1"), ["shingle"], "inner"
    )
    rare_candidates = _find_rare_shingle_candidates(
        postings.where(frequency.between(2, _RARE_SHINGLE_THRESHOLD)), threshold
    )
    return (
        rare_candidates.unionByName(common_candidates.select(*rare_candidates.columns))
        .groupBy("block", "node", "size")
        .agg(F.collect_set("place").alias("entries"))
    )


def _find_rare_shingle_candidates(
    postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return both sets of each pair that shares a rare shingle and may have enough prefix overlap."""
    posting = F.struct("node", "size", "level", "n_common", "place")
    posting_lists = postings.groupBy("shingle").agg(
        F.sort_array(F.collect_list(posting)).alias("sets")
    )
    x, y, sets = F.col("x"), F.col("y"), F.col("sets")
    numerator, denominator = threshold.as_integer_ratio()
    min_size, max_size = (
        func(x["size"], y["size"]).cast("long") for func in (F.least, F.greatest)
    )
    matches = (
        posting_lists.select(sets, F.posexplode(sets).alias("i", "x"))
        .withColumn(
            "y", F.explode(F.slice(sets, F.col("i") + 2, _RARE_SHINGLE_THRESHOLD))
        )
        .select(sets[0]["node"].alias("block"), x, y)
        .where(denominator * min_size >= numerator * max_size)
    )
    required_matches = F.least(x["level"], y["level"]) - F.least(
        x["n_common"], y["n_common"]
    )

    def aggregate_side(side: Column) -> Column:
        return F.struct(
            *(F.min(side[name]).alias(name) for name in ("node", "size", "place"))
        )

    pairs = matches.groupBy(x["node"], y["node"]).agg(
        (F.count("*") >= F.min(required_matches)).alias("enough"),
        F.min_by("block", x["place"]).alias("block"),
        F.array(aggregate_side(x), aggregate_side(y)).alias("ends"),
    )
    return pairs.where("enough").select("block", F.inline("ends"))


def _slice_weight(slice_shingles: int) -> Column:
    """Return the slice capacity that a set uses, in shingles."""
    return F.greatest("size", F.lit(slice_shingles // _SETS_PER_SLICE))


def _find_clique_candidates(
    sorted_sets: DataFrame, blocks: DataFrame, slice_shingles: int
) -> DataFrame:
    """Return the sets in multi-slice blocks, each with its largest block as candidate `clique`."""
    block_loads = blocks.groupBy("block").agg(
        F.sum(_slice_weight(slice_shingles)).alias("load")
    )
    large_blocks = block_loads.where(F.col("load") > slice_shingles)
    return (
        salted_lookup_join(
            blocks.select("block", "node"), large_blocks, ["block"], "inner"
        )
        .groupBy("node")
        .agg(F.max(F.struct("load", "block"))["block"].alias("clique"))
        .join(sorted_sets.select("node", "name", "copies", "shingles"), "node")
    )


def _build_tiles(
    sorted_sets: DataFrame, blocks: DataFrame, cliques: DataFrame, slice_shingles: int
) -> DataFrame:
    """Replicate each block's sets to every pair of slices (`left`, `right`) that includes them.

    The last slices are reserved for the block's largest clique and are not paired with each other.
    """
    members = blocks.join(cliques.select("node", "clique"), "node", "left")
    slice_counts = _count_block_slices(members, slice_shingles)
    hot_keys = find_hot_keys(blocks, ["block"])
    members_with_counts = salted_lookup_join(
        members.drop("size"), slice_counts, ["block"], "inner", hot_keys
    )
    in_largest_clique = F.col("clique") == F.col("largest")
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    node_hash = F.xxhash64("node")
    assigned_slice = F.when(
        in_largest_clique, n_outer + F.pmod(node_hash, n_inner)
    ).otherwise(F.pmod(node_hash, n_outer))
    n_paired_slices = F.when(in_largest_clique, n_outer).otherwise(n_outer + n_inner)
    slice_id = F.col("slice")
    paired_id = F.col("other")
    return (
        members_with_counts.join(sorted_sets.drop("frequencies"), "node")
        .withColumn("slice", assigned_slice)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_slices - 1)))
        .withColumns(
            {
                "left": F.least(slice_id, paired_id),
                "right": F.greatest(slice_id, paired_id),
            }
        )
        .drop("node", "other", "largest", "inner", "outer")
    )


def _count_block_slices(members: DataFrame, slice_shingles: int) -> DataFrame:
    """Count the slices for each block's `largest` clique (`inner`) and its other sets (`outer`).

    Blocks that consist of a single clique need no comparisons and are omitted.
    """
    load, count = F.col("load"), F.col("count")
    clique_stats = members.groupBy("block", "clique").agg(
        F.sum(_slice_weight(slice_shingles)).alias("load"), F.count("*").alias("count")
    )
    largest = F.max(
        F.when(F.col("clique").isNotNull(), F.struct(load, count, "clique"))
    )
    inner_load = F.zeroifnull(largest["load"])
    inner_count = F.zeroifnull(largest["count"])

    def count_slices(weight: Column, n_sets: Column) -> Column:
        return F.least(F.ceil(weight / slice_shingles), n_sets)

    slice_counts = clique_stats.groupBy("block").agg(
        largest["clique"].alias("largest"),
        count_slices(inner_load, inner_count).alias("inner"),
        count_slices(F.sum(load) - inner_load, F.sum(count) - inner_count).alias(
            "outer"
        ),
    )
    return slice_counts.where(F.col("outer") > 0)
