"""An exact n-gram Jaccard self-join using prefix filtering under multiple global token orderings.

Two sets can reach a Jaccard threshold only if their prefixes overlap under any given global ordering of the tokens.

1. Documents with identical shingle sets are deduplicated into one set.
2. A prefilter prunes sets that have too many unique shingles to match any other set, which is most of a corpus.
3. The first ordering is by frequency, rarest first. Sets whose prefixes overlap are grouped into tiles of bounded size.
4. Each tile applies further prefix filters under hashed orderings, verifies the remaining candidate pairs, and returns
   a spanning forest of its links instead of every pair.
5. Connected components merges the forests.

Shingles and sets are identified by 64-bit hashes. Expect about one hash collision among six billion sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lendlake.llm.batches import from_arrow, to_ragged_array, split_batches
from lendlake.llm.components import connected_components
from lendlake.llm.corpus import (
    row_key,
    prepare_texts_for_python,
    unwrap_rows,
    wrap_rows,
)
from lendlake.llm.shingles import (
    label_components,
    compute_set_ids,
    build_shingle_sets,
    find_similar_pairs,
)
from lendlake.operators.joins import (
    exclude_keys,
    broadcast_if_small,
    skew_aware_join,
    semi_join,
)
from lendlake.scratch import ScratchSpace

_FILTER_STEPS = 1024
# A large bucket is split into this many blocks before the blocks grow beyond their minimum size.
_BLOCKS_BEFORE_GROWTH = 16


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    The other fields only control how the work is partitioned and never affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    hashed_orders: int = 2
    least_block_sets: int = 128
    most_block_sets: int = 1024
    most_block_shingles: int = 500_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1."
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def groups(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Assign each row of ``docs`` (doc_id, text) to a near-duplicate group.

        Returns one row per input row, with columns doc_id, n_shingles, component_id, representative_id and row_key.

        Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with fewer than
        ``width`` words is a single shingle; a null or blank text has no shingles and is never linked.
        ``component_id`` is the smallest doc_id in the row's connected component, including its own, and is null only if
        all of them are null. ``representative_id`` is the smallest doc_id with an identical shingle set. Duplicate rows
        are treated as separate documents, the threshold is inclusive, and an empty input returns no rows.

        :param count_links: also return ``n_links``, the number of other rows that each row is directly linked to.
            This requires an all-pairs comparison within large near-duplicate groups, which is otherwise avoided.
        """
        texts = prepare_texts_for_python(docs, row_key().alias("row_key"))
        with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
            fingerprints = scratch.table(self._members(texts))
            distinct_sets = scratch.table(self._classes(fingerprints))
            sets = scratch.table(
                self._sets(texts, scratch.table(self._sieved(texts, distinct_sets)))
            )
            prefixes = scratch.table(self._rare_prefixes(sets, scratch))
            if count_links:
                sets = sets.join(distinct_sets.select("set_id", "copies"), "set_id")
            forests = self._forests(sets, prefixes, scratch, count_links)

            edges = forests.filter(col("set_id") != col("hub")).select("set_id", "hub")
            components = connected_components(edges, scratch).withColumnRenamed(
                "node", "set_id"
            )
            set_metadata = scratch.table(
                _with_component_ids(distinct_sets, components, scratch)
            )
            if count_links:
                link_counts = forests.groupBy("set_id").agg(
                    F.sum("links").alias("links")
                )
                set_metadata = scratch.table(
                    set_metadata.join(link_counts, "set_id", "left")
                )

            id_columns = [
                coalesce(name, "doc_id").alias(name)
                for name in ("component_id", "representative_id")
            ]
            n_links = [
                (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links")
            ] * count_links
            rows = skew_aware_join(
                fingerprints, set_metadata, "set_id", spread_by="row_key"
            )
            return scratch.result(
                rows.select("doc_id", "n_shingles", *id_columns, *n_links, "row_key")
            )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the rows with the smallest doc_id in each group, with all their columns.

        Rows with the same doc_id and text are reduced to one. Blank texts belong to no group, so they are kept. Rows
        are selected by key, so most texts are filtered at the scan without a shuffle.
        """
        is_canonical = bool_and(col("doc_id").eqNullSafe(col("component_id"))).alias(
            "leads"
        )
        key_stats = (
            self.groups(docs)
            .groupBy("row_key")
            .agg(is_canonical, count("*").alias("repeats"))
        )
        rows = wrap_rows(docs, row_key().alias("row_key"))
        with ScratchSpace(docs.sparkSession, "copies") as scratch:
            duplicate_keys = scratch.table(
                key_stats.filter(~col("leads") | (col("repeats") > 1))
            )
            unique_rows = unwrap_rows(
                exclude_keys(rows, scratch.result(duplicate_keys), "row_key")
            )
            if duplicate_keys.filter("leads").isEmpty():
                return unique_rows
            repeated_rows = semi_join(
                rows, scratch.result(duplicate_keys.filter("leads")), "row_key"
            )
        row_number = F.row_number().over(
            Window.partitionBy("row_key").orderBy("content")
        )
        return unique_rows.union(
            unwrap_rows(
                repeated_rows.withColumn("place", row_number).filter(col("place") == 1)
            )
        )

    def _members(self, texts: DataFrame) -> DataFrame:
        width = self.width

        def compute_fingerprints(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = build_shingle_sets(batch["text"], width)
                columns = {
                    "set_id": compute_set_ids(sets),
                    "n_shingles": [len(tokens) for tokens in sets],
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "row_key": batch["row_key"], **columns}
                )

        return texts.mapInArrow(
            compute_fingerprints,
            "doc_id long, row_key long, set_id long, n_shingles long",
        )

    @staticmethod
    def _classes(fingerprints: DataFrame) -> DataFrame:
        """Return one row per distinct non-empty shingle set, with the row key of one document that has that set."""
        return (
            fingerprints.filter(col("n_shingles") > 0)
            .groupBy("set_id", "n_shingles")
            .agg(
                F.min("doc_id").alias("first_doc"),
                F.min("row_key").alias("row_key"),
                count("*").alias("copies"),
            )
        )

    def _sieved(self, texts: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Return the row keys of the sets that could be similar to another set.

        Shingles unique to one set cannot be in any intersection. To prove that a set has too many, it is enough to
        sample a fraction of the hash range somewhat larger than the fraction that a similar set may lack. The sample
        covers every document, and any set that it does not rule out remains a candidate.
        """
        width = self.width
        sample_cutoff = int(_FILTER_STEPS * 1.5 * (1 - self.threshold))

        def sample_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = build_shingle_sets(batch["text"], width)
                tokens = to_ragged_array(sets)
                is_sampled = tokens.values % _FILTER_STEPS <= sample_cutoff
                set_ids = np.repeat(compute_set_ids(sets), tokens.sizes)
                yield pa.record_batch(
                    {"token": tokens.values[is_sampled], "owner": set_ids[is_sampled]}
                )

        unique_counts = (
            texts.select("text")
            .mapInArrow(sample_shingles, "token long, owner long")
            .groupBy("token")
            .agg(F.min("owner").alias("set_id"), F.max("owner").alias("last_owner"))
            .filter(col("set_id") == col("last_owner"))
            .groupBy("set_id")
            .agg(count("*").alias("alone"))
        )
        max_overlap = col("n_shingles") - zeroifnull("alone")
        candidates = distinct_sets.join(unique_counts, "set_id", "left").filter(
            _covers_set_fraction(max_overlap, self._ratio)
        )
        return candidates.select("row_key")

    def _sets(self, texts: DataFrame, candidate_keys: DataFrame) -> DataFrame:
        width = self.width

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = build_shingle_sets(batch["text"], width)
                shingles = to_ragged_array(sets)
                yield pa.record_batch(
                    {
                        "set_id": compute_set_ids(sets),
                        "n_shingles": shingles.sizes,
                        "shingles": shingles.to_arrow(),
                    }
                )

        distinct_texts = (
            semi_join(texts, candidate_keys, "row_key")
            .select("row_key", "text")
            .dropDuplicates(["row_key"])
        )
        return distinct_texts.select("text").mapInArrow(
            compute_shingles, "set_id long, n_shingles long, shingles array<long>"
        )

    def _rare_prefixes(self, sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return each set's rarest-first prefix, excluding tokens unique to the set, and its bucket key (``home``).

        The smaller of two similar sets must share a larger fraction of its tokens, so the two must overlap in a shorter
        part of its prefix (``core``). Texts that only fill in a common template have an empty core and are never paired
        with each other. The bucket key is the first of the prefix's most frequent tokens, which candidate pairs tend to
        share.
        """
        tokens = sets.select("set_id", "n_shingles", explode("shingles").alias("token"))
        counts = tokens.groupBy("token").count().filter(col("count") > 1)
        shared_tokens = scratch.table(
            counts.select("token", floor(log2("count")).cast("int").alias("commonness"))
        )
        reverse_rank = F.row_number().over(
            Window.partitionBy("set_id").orderBy(desc("commonness"), desc("token"))
        )
        in_core = _covers_set_fraction(
            col("from_the_end"), 2 * self._ratio / (1 + self._ratio)
        ).alias("in_core")
        entries = sort_array(collect_list(struct(-col("commonness"), "token", in_core)))
        return (
            skew_aware_join(
                tokens, shared_tokens, "token", spread_by="set_id", how="inner"
            )
            .withColumn("from_the_end", reverse_rank)
            .filter(_covers_set_fraction(col("from_the_end"), self._ratio))
            .groupBy("set_id", "n_shingles")
            .agg(entries["token"].alias("prefix"), entries["in_core"].alias("core"))
            .withColumn("home", col("prefix")[0])
        )

    def _blocked(self, prefixes: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Add the number of ``blocks`` that each set's bucket is split into, and the set's ``block`` index."""
        num_sets = count("*")
        num_blocks = greatest(
            least(num_sets / self.least_block_sets, lit(_BLOCKS_BEFORE_GROWTH)),
            num_sets / self.most_block_sets,
            F.sum("n_shingles") / self.most_block_shingles,
        )
        buckets = scratch.table(
            prefixes.groupBy("home").agg(ceil(num_blocks).alias("blocks"))
        )
        return skew_aware_join(
            prefixes, buckets, "home", spread_by="set_id"
        ).withColumn("block", pmod("set_id", "blocks"))

    def _forests(
        self,
        sets: DataFrame,
        prefixes: DataFrame,
        scratch: ScratchSpace,
        count_links: bool,
    ) -> DataFrame:
        """Return (set_id, hub, links): edges that span the similarity graph, with partial link counts for each set.

        Unless links are counted, an initial pass compares the sets of each multi-block bucket only with its first
        block, and the first blocks with each other. Each resulting component moves to its own bucket, marked
        ``settled``, within which no further comparisons are made. This keeps the cost of a large near-duplicate
        cluster linear in its size.
        """
        blocked_sets = self._blocked(
            prefixes.withColumn("settled", lit(False)), scratch
        )
        multi_block_sets = blocked_sets.filter(col("blocks") > 1)
        if count_links or multi_block_sets.isEmpty():
            return scratch.table(
                self._compare(
                    sets, scratch.table(_assign_prefix_tiles(blocked_sets, scratch))
                )
            )

        first_blocks = multi_block_sets.filter(col("block") == 0).withColumn(
            "blocks", lit(1).cast("long")
        )
        tile_assignments = _assign_first_block_tiles(multi_block_sets).union(
            _assign_prefix_tiles(first_blocks, scratch)
        )
        initial_edges = scratch.table(
            self._compare(sets, scratch.table(tile_assignments)).select("set_id", "hub")
        )
        components = connected_components(initial_edges, scratch).toDF("set_id", "hub")
        has_component = col("hub").isNotNull()
        rebucketed = prefixes.join(
            broadcast_if_small(components), "set_id", "left"
        ).withColumns({"settled": has_component, "home": coalesce("hub", "home")})
        remaining_edges = self._compare(
            sets,
            scratch.table(
                _assign_prefix_tiles(self._blocked(rebucketed, scratch), scratch)
            ),
        )
        return scratch.table(remaining_edges).unionByName(
            components, allowMissingColumns=True
        )

    def _compare(self, sets: DataFrame, tile_assignments: DataFrame) -> DataFrame:
        """Join the two sides of each tile, returning one row per linked set with its local component root (``hub``)."""
        threshold = self._ratio
        hashed_orders = self.hashed_orders

        def join_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("on_left", "descending"), ("set_id", "ascending")])
            tokens = from_arrow(tile["shingles"]).rows()
            prefixes = from_arrow(tile["prefix"]).rows()
            left = np.flatnonzero(tile["on_left"].to_numpy())
            right = np.flatnonzero(tile["on_right"].to_numpy())
            src, dst = find_similar_pairs(
                tokens, prefixes, left, right, threshold, hashed_orders
            )

            set_ids = tile["set_id"].to_numpy()
            num_rows = tile.num_rows
            copies = (
                tile["copies"].to_numpy()
                if "copies" in tile.column_names
                else np.ones(num_rows)
            )
            link_counts = (
                np.bincount(src, copies[dst], num_rows)
                + np.bincount(dst, copies[src], num_rows)
            ).astype(np.int64)
            roots = set_ids[label_components(num_rows, src, dst)]
            is_linked = link_counts > 0
            return pa.table(
                {
                    "set_id": set_ids[is_linked],
                    "hub": roots[is_linked],
                    "links": link_counts[is_linked],
                }
            )

        # Range partitioning balances row counts; hash partitioning could put several full tiles in one task.
        tiles = tile_assignments.join(sets, "set_id").repartitionByRange("tile")
        return tiles.groupBy("tile").applyInArrow(
            join_tile, "set_id long, hub long, links long"
        )


def _covers_set_fraction(token_count: Column, fraction: Fraction) -> Column:
    """Check whether ``token_count`` is at least the given fraction of ``n_shingles``."""
    return (
        token_count.cast("long") * fraction.denominator
        >= col("n_shingles") * fraction.numerator
    )


def _with_component_ids(
    distinct_sets: DataFrame, components: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return (set_id, copies, component_id, representative_id), given the component of every linked set."""
    labelled_sets = distinct_sets.join(components, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )
    component_ids = scratch.table(
        labelled_sets.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    )
    sets_with_ids = skew_aware_join(
        labelled_sets,
        component_ids,
        "component",
        spread_by="set_id",
        skew_of=components,
    )
    return sets_with_ids.select(
        "set_id", "copies", "component_id", col("first_doc").alias("representative_id")
    )


def _assign_first_block_tiles(multi_block_sets: DataFrame) -> DataFrame:
    """Assign sets to one tile per block, which compares the bucket's first block with itself and with that block."""
    is_first_block = col("block") == 0
    target_blocks = when(is_first_block, sequence(lit(1), col("blocks") - 1)).otherwise(
        array("block")
    )
    return multi_block_sets.withColumn("visited", explode(target_blocks)).select(
        xxhash64("home", "visited").alias("tile"),
        "set_id",
        "prefix",
        is_first_block.alias("on_left"),
        lit(True).alias("on_right"),
    )


def _assign_prefix_tiles(blocked_sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign sets to tiles of two blocks so that each pair of similar sets is compared in exactly one tile.

    A set is replicated to every bucket (``host``) with which it shares a prefix token that is in a ``core`` on either
    side. Its own bucket is skipped if that is marked ``settled``.
    """
    posting = inline(arrays_zip("prefix", "core")).alias("token", "in_core")
    postings = blocked_sets.select("set_id", "home", "blocks", "settled", posting)
    token_buckets = postings.groupBy(
        "token", col("home").alias("host"), col("blocks").alias("host_blocks")
    ).agg(bool_or("in_core").alias("in_host_core"))
    target_buckets = (
        skew_aware_join(
            postings,
            scratch.table(token_buckets),
            "token",
            spread_by="set_id",
            how="inner",
        )
        .filter(col("in_core") | col("in_host_core"))
        .filter(~col("settled") | (col("host") != col("home")))
        .select("set_id", "host", "host_blocks")
        .distinct()
    )
    source_key = xxhash64("home", "block")
    target_key = xxhash64("host", "host_block")
    return (
        blocked_sets.join(target_buckets, "set_id")
        .withColumn("host_block", explode(sequence(lit(0), col("host_blocks") - 1)))
        .select(
            xxhash64(
                least(source_key, target_key), greatest(source_key, target_key)
            ).alias("tile"),
            "set_id",
            "prefix",
            (source_key <= target_key).alias("on_left"),
            (source_key >= target_key).alias("on_right"),
        )
    )
