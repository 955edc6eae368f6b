"""Near-duplicate line removal using an exact set-similarity join.

Each line is represented as a set of 64-bit word hashes. With words in a global order, rarest
first, two similar sets must share a word in their prefixes (Xiao et al., 2008). Lines are joined
on prefix words, candidate pairs are pruned by length, positional and parity bitmap filters, and
the remaining pairs are verified by Jaccard similarity. The filters produce no false negatives.

Large groups avoid all-pairs comparison. Exact duplicates are removed first. Each line is then
compared with a few cluster leaders, which finds most near-duplicates in one pass. Those lines are
marked ``settled`` and need no further match. Only built-in DataFrame operations are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.functions.numbers import or_zero
from towerline.llm.corpus import (
    ASCII_SPACE,
    document_key,
    let,
    join_doc_results,
    workspace,
)
from towerline.operators.combine import keep_first, top_n_per_group
from towerline.scratch import as_lookup, cached, checkpointed, staged

# A word's code has its frequency level in the high bits and its hash in the low bits. The level
# increases with the count of the word's hash bucket. Code collisions only add candidate pairs.
_HASH_BITS = 44
_LEVELS_PER_DOUBLING = 4
# Long lines would saturate 64 bits, so they get a second bitmap over half of the hash space.
_BITMAPS = ("parity", "odd_parity")
_LONG_LINE_WORDS = 56
_RARE_GAPS = "\t\v\f\r"
_DIGEST = ["digest_high", "digest_low"]
_MIN_KIN = 8
_LEADERS_TRIED = 4
_CROWD = 64


@dataclass(frozen=True)
class _JaccardBounds:
    """Bounds implied by a Jaccard threshold of ``top / bottom``, in exact integer arithmetic."""

    top: int
    bottom: int

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        return _ceil_div(
            (size + other_size).cast("long") * self.top, self.top + self.bottom
        )

    def allows(self, diff_size: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with a symmetric difference of ``diff_size`` meet the threshold."""
        return diff_size * (self.top + self.bottom) <= (size + other_size) * (
            self.bottom - self.top
        )

    def prefix(self, size: Column) -> Column:
        """Return the prefix length that guarantees a shared word with every similar set."""
        return (size - _ceil_div(size.cast("long") * self.top, self.bottom) + 1).cast(
            "int"
        )


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = 16
) -> DataFrame:
    """Add ``clean_text``, ``n_lines`` and ``removed_lines`` (zero-based line numbers).

    Lines are split on line feeds and words on ASCII whitespace; case and punctuation are
    significant. A line is removed if its Jaccard similarity with any earlier line, removed or not,
    is at least ``threshold``. Lines are ordered by ``corpus.document_key``, then by line number.
    Blank lines are kept and not counted. Null text stays null. Rows with the same ID and text are
    treated as one document and get the same result.

    Word frequencies are counted in ``2 ** rarity_bits`` hash buckets. The counts only determine
    word order, so ``rarity_bits`` affects performance but never the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    jaccard = _JaccardBounds(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    with workspace(docs.sparkSession), cached(_build_word_sets(docs)) as word_sets:
        lines = _distinct_lines(word_sets, jaccard, rarity_bits)
        verify = partial(_verify_candidate_pairs, lines, word_sets, jaccard)
        # One leader can appear in a large fraction of the pairs, so use a lookup to avoid skew.
        leader_matches = staged(
            verify(_leader_candidate_pairs(lines, jaccard), hold=as_lookup)
        )
        prefix_matches = verify(
            _prefix_candidate_pairs(lines, leader_matches, jaccard), hold=checkpointed
        )
        retained_lines = lines.join(
            as_lookup(leader_matches.union(prefix_matches)), "id", "left_anti"
        )
        # Flatten the key: Spark sorts primitive columns much faster than structs.
        by_document = retained_lines.select("doc.*", "line").groupBy(
            "doc_id", "text_hash"
        )
        retained_by_doc = by_document.agg(F.collect_list("line").alias("lines"))
        retained_by_doc = retained_by_doc.select(
            F.struct("doc_id", "text_hash").alias("doc"), "lines"
        )
        return join_doc_results(docs, retained_by_doc, _build_result_columns)


def _ceil_div(number: Column, divisor: int) -> Column:
    return F.call_function("div", number + (divisor - 1), F.lit(divisor))


def _has_word(line: Column) -> Column:
    return (F.ascii(line) > ord(" ")) | line.rlike(f"[^{ASCII_SPACE}]")


def _rarity_bucket(word_hash: Column, rarity_bits: int) -> Column:
    return word_hash.bitwiseAND((1 << rarity_bits) - 1)


def _word_hashes(line: Column) -> Column:
    """Return the hashes of a line's distinct words."""
    # Splitting on a single space is much faster than on a regex, but leaves empty strings to drop.
    has_other_whitespace = reduce(or_, map(line.contains, _RARE_GAPS))
    normalized = F.when(
        has_other_whitespace, F.translate(line, _RARE_GAPS, " " * len(_RARE_GAPS))
    ).otherwise(line)
    hashes = F.transform(F.split(normalized, " "), lambda word: F.xxhash64(word))
    return F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))


def _build_word_sets(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's position, distinct word ``hashes`` and their digest."""
    text = F.col("text")
    return (
        docs.select(document_key().alias("doc"), "text")
        .select("doc", F.posexplode(F.split(text, "\n")).alias("line", "text"))
        .filter(_has_word(text))
        .select("doc", "line", _word_hashes(text).alias("hashes"))
        .withColumns({name: F.xxhash64(F.lit(name), "hashes") for name in _DIGEST})
    )


def _compute_rarity_levels(word_sets: DataFrame, rarity_bits: int) -> Column:
    """Return a fixed-size array of bucket frequency levels, shifted into a code's high bits."""
    words = word_sets.select(F.explode("hashes").alias("word"))
    bucket_counts = words.groupBy(
        _rarity_bucket(F.col("word"), rarity_bits).alias("id")
    ).count()
    all_buckets = word_sets.sparkSession.range(
        1 << rarity_bits, numPartitions=1
    ).select("id", F.lit(1))
    buckets = (
        bucket_counts.union(all_buckets)
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
    )
    entry = F.shiftleft("id", 8) + F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    table = staged(buckets.agg(F.collect_list(entry).alias("entries")))
    # Keep the codes non-nullable so that Spark sorts them as primitives.
    levels = F.transform(
        F.sort_array("entries"),
        lambda packed: F.shiftleft(or_zero(packed % 256), _HASH_BITS),
    )
    return F.coalesce(table.select(levels).scalar(), F.array())


def _parity_bitmap(places: int) -> Column:
    """Build a 64-bit XOR bitmap of a line's words. Each differing word changes at most one bit.

    Words hash to one of ``places`` slots (a power of two). Only the last 64 slots map to a bit.
    """
    masks = ["0L"] * (places - 64) + [f"shiftleft(1L, {bit})" for bit in range(64)]
    mask_array = F.expr(f"array({', '.join(masks)})")

    def flip_bit(bitmap: Column, code: Column) -> Column:
        return bitmap.bitwiseXOR(mask_array[code.bitwiseAND(places - 1)])

    return F.aggregate("codes", F.lit(0).cast("long"), flip_bit)


def _first_occurrences(word_sets: DataFrame) -> DataFrame:
    """Drop exact duplicate lines, keeping the first occurrence.

    For a duplicated line, only the copies with the smallest (or a null) ``doc_id`` are shuffled.
    """
    doc_id = F.col("doc.doc_id")
    first_id = F.col("first_id")
    digest_counts = word_sets.groupBy(_DIGEST).agg(
        F.count("*").alias("count"), F.min(doc_id).alias("first_id")
    )
    duplicates = as_lookup(digest_counts.filter(F.col("count") > 1).drop("count"))
    candidates = word_sets.join(duplicates, _DIGEST).filter(
        doc_id.isNull() | (doc_id == first_id)
    )
    deduplicated = keep_first(candidates.drop("first_id"), _DIGEST, ["doc", "line"])
    return word_sets.join(duplicates, _DIGEST, "left_anti").unionByName(deduplicated)


def _distinct_lines(
    word_sets: DataFrame, jaccard: _JaccardBounds, rarity_bits: int
) -> DataFrame:
    """Return the first occurrence of each line, with an ``id`` and the columns the filters use."""

    def encode_words(levels: Column) -> Column:
        def encode_word(word_hash: Column) -> Column:
            truncated_hash = F.shiftrightunsigned(word_hash, 64 - _HASH_BITS)
            return levels[_rarity_bucket(word_hash, rarity_bits)].bitwiseOR(
                truncated_hash
            )

        return F.transform("hashes", encode_word)

    size = F.size("codes")
    return staged(
        _first_occurrences(word_sets)
        .withColumn("levels", F.array(_compute_rarity_levels(word_sets, rarity_bits)))
        .withColumn("codes", F.sort_array(F.transform("levels", encode_words)[0]))
        .select(
            "doc",
            "line",
            size.alias("size"),
            F.slice("codes", 1, jaccard.prefix(size)).alias("prefix"),
            _parity_bitmap(64).alias("parity"),
            F.when(size >= _LONG_LINE_WORDS, _parity_bitmap(128)).alias("odd_parity"),
        )
        .withColumn("prefix_end", F.element_at("prefix", -1))
        # The table is materialized, so the generated IDs are stable.
        .withColumn("id", F.monotonically_increasing_id())
    )


def _bitmap_filter_slack(
    jaccard: _JaccardBounds, size: Column, other_size: Column
) -> Column:
    """Return the allowed Hamming distance of lines ``a`` and ``b`` minus its bitmap lower bound.

    A negative value means the lines cannot match.
    """
    parity_diff, odd_diff = (
        F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")) for name in _BITMAPS
    )
    two_bitmap_bound = F.bit_count(parity_diff.bitwiseXOR(odd_diff)) + F.bit_count(
        odd_diff
    )
    max_distance = size + other_size - 2 * jaccard.overlap(size, other_size)
    return max_distance - F.coalesce(two_bitmap_bound, F.bit_count(parity_diff))


def _leader_candidate_pairs(lines: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Pair each line with the few earlier cluster leaders most likely to match it.

    Lines with the same size and last prefix word form a cluster, whose earliest line is the
    leader. A line is compared with every leader whose prefix contains its last prefix word.
    """
    keyed_lines = lines.withColumnRenamed("prefix_end", "code")
    clusters = (
        keyed_lines.groupBy("code", "size")
        .count()
        .filter(F.col("count") >= _MIN_KIN)
        .drop("count")
    )
    members = keyed_lines.join(as_lookup(clusters), clusters.columns, "left_semi")
    leaders = keep_first(members, clusters.columns, ["doc", "line"])
    leaders = as_lookup(leaders.withColumn("code", F.explode("prefix")).drop("prefix"))
    sizes = F.col("a.size"), F.col("b.size")
    slack = _bitmap_filter_slack(jaccard, *sizes)
    candidates = (
        keyed_lines.alias("a")
        .join(leaders.alias("b"), "code")
        .filter((F.least(*sizes) >= jaccard.overlap(*sizes)) & (slack >= 0))
        .filter(F.struct("b.doc", "b.line") < F.struct("a.doc", "a.line"))
        .select("a.id", F.col("b.id").alias("leader"), slack.alias("slack"))
    )
    top_candidates = top_n_per_group(
        candidates, ["id"], [F.desc("slack"), "leader"], _LEADERS_TRIED, "place"
    )
    return top_candidates.select("id", "leader")


def _prefix_candidate_pairs(
    lines: DataFrame, settled: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Return the pairs that pass the filters, possibly omitting those whose later line is settled.

    ``settled`` holds the IDs of known duplicates. The shorter line of a pair can use a shorter
    prefix. When many settled lines share a word, they are indexed under a second join key that
    only unsettled lines probe.
    """
    size = F.col("size")
    code = F.col("code")
    is_settled = F.col("settled")
    flagged_lines = lines.join(
        as_lookup(settled.withColumn("settled", F.lit(True))), "id", "left"
    )
    postings = flagged_lines.select(
        "id",
        "doc.doc_id",
        "size",
        *_BITMAPS,
        is_settled.isNotNull().alias("settled"),
        F.posexplode("prefix").alias("place", "code"),
    )
    in_short_prefix = F.col("place") <= size - jaccard.overlap(size, size)
    settled_counts = postings.filter(is_settled & in_short_prefix).groupBy(code).count()
    postings = postings.join(
        as_lookup(settled_counts.filter(F.col("count") > _CROWD)), "code", "left"
    )
    is_hot_key = F.col("count").isNotNull()

    def build_join_key(use_second_key: Column) -> Column:
        return 2 * code + (is_hot_key & use_second_key).cast("long")

    # There are many postings, so pack their small fields into one column to reduce shuffle size.
    packed_fields = (
        F.shiftleft(size.cast("long"), 32) + 2 * F.col("place") + is_settled.cast("int")
    )
    doc_id = F.when(is_hot_key, F.col("doc_id")).alias("doc_id")
    posting_cols = ("id", doc_id, *_BITMAPS, packed_fields.alias("figures"))
    probe_keys = F.explode(F.sequence(2 * code, build_join_key(~is_settled)))
    shorter = postings.filter(in_short_prefix).select(
        build_join_key(is_settled).alias("key"), *posting_cols
    )
    longer = postings.select(probe_keys.alias("key"), *posting_cols)

    a, b = map(_posting_fields, "ab")
    sizes = a["size"], b["size"]
    max_overlap = F.least(a["size"] - a["place"], b["size"] - b["place"])
    bitmap_distance = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity")))
    is_redundant = (
        F.when(a["doc_id"] > b["doc_id"], a["settled"])
        .when(a["doc_id"] < b["doc_id"], b["settled"])
        .otherwise(a["settled"] & b["settled"])
    )
    return (
        shorter.alias("a")
        .join(longer.alias("b"), "key")
        # The later filters imply this one, but it is the cheapest and rejects nearly all pairs.
        .filter(jaccard.allows(bitmap_distance, *sizes))
        .filter(
            (a["size"] < b["size"]) | ((a["size"] == b["size"]) & (a["id"] < b["id"]))
        )
        .filter(
            (max_overlap >= jaccard.overlap(*sizes))
            & (_bitmap_filter_slack(jaccard, *sizes) >= 0)
            & ~is_redundant
        )
        .select("a.id", "b.id")
    )


def _posting_fields(side: str) -> dict[str, Column]:
    packed_fields = F.col(f"{side}.figures")
    return {
        "id": F.col(f"{side}.id"),
        "doc_id": F.col(f"{side}.doc_id"),
        "size": F.shiftright(packed_fields, 32),
        "place": F.shiftright(packed_fields.bitwiseAND((1 << 32) - 1), 1),
        "settled": packed_fields.bitwiseAND(1) == 1,
    }


def _verify_candidate_pairs(
    lines: DataFrame,
    word_sets: DataFrame,
    jaccard: _JaccardBounds,
    pairs: DataFrame,
    hold: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``id`` of the later line in each pair whose full word sets meet the threshold.

    The word sets are fetched once, and ``hold`` materializes them for the joins to both sides of
    each pair.
    """
    pairs = staged(pairs.toDF("one", "other").distinct())
    candidate_ids = pairs.select(
        F.explode(F.array("one", "other")).alias("id")
    ).distinct()
    positions = lines.join(as_lookup(candidate_ids), "id", "left_semi").select(
        "id", "doc", "line"
    )
    candidate_sets = keep_first(
        word_sets.join(as_lookup(positions), ["doc", "line"]), ["id"], ["line"]
    )
    position = F.struct("doc", "line", "id").alias("place")
    candidate_sets = hold(candidate_sets.select("id", position, "hashes"))
    min_overlap = jaccard.overlap(F.size("a.hashes"), F.size("b.hashes"))
    return (
        pairs.join(candidate_sets.alias("a"), F.col("one") == F.col("a.id"))
        .join(candidate_sets.alias("b"), F.col("other") == F.col("b.id"))
        .filter(F.size(F.array_intersect("a.hashes", "b.hashes")) >= min_overlap)
        .select(F.greatest("a.place", "b.place")["id"].alias("id"))
        .distinct()
    )


def _build_result_columns(kept: Column) -> Column:
    """Build the result struct from a document's retained line numbers."""
    retained_indices = F.coalesce(kept["lines"], F.array().cast("array<int>"))

    def build_from_lines(lines: Column) -> Column:
        def build_struct(non_blank_indices: Column) -> Column:
            removed_indices = F.array_except(non_blank_indices, retained_indices)
            output_indices = F.array_except(all_indices, removed_indices)
            text = F.array_join(
                F.transform(output_indices, lambda number: lines[number]), "\n"
            )
            return F.struct(
                F.when(F.col("text").isNotNull(), text).alias("clean_text"),
                F.size(non_blank_indices).alias("n_lines"),
                removed_indices.alias("removed_lines"),
            )

        all_indices = F.sequence(F.lit(0), F.size(lines) - 1)
        return let(
            F.filter(all_indices, lambda number: _has_word(lines[number])), build_struct
        )

    return let(F.split(F.coalesce(F.col("text"), F.lit("")), "\n"), build_from_lines)
