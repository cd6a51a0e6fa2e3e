"""Repair conversation structure with minimum-cost edits.

Each conversation is split into chunks of bounded length, which are decoded independently. Nearly all conversations fit
in a single chunk, whose boundary states are known, and need only one shuffle. Longer ones are sorted using range
partitioning, and :mod:`lendlake.llm.stitching` resolves the boundary states of their chunks. The Python decoder
receives one symbol per message rather than the text.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    left,
    length,
    lit,
    lower,
    md5,
    nvl2,
    posexplode,
    regexp_extract_all,
    right,
    row_number,
    rtrim,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lendlake.llm.corpus import WHITE_SPACE, configure_arrow_batch_size, sanitize_text
from lendlake.llm.stitching import CHUNK_KEY, stitch_chunks
from lendlake.llm.viterbi import (
    AT_END,
    DELETE,
    INSERT,
    KEEP,
    MUST_GO,
    OTHER_ROLE,
    REROLE,
    START,
    EditCosts,
    Lattice,
)
from lendlake.operators.joins import exclude_keys, skew_aware_join, narrowed_to
from lendlake.operators.ordering import number_rows
from lendlake.scratch import ScratchSpace

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_VALID_ROLE_PAIRS = ("su", "ua", "au")
# One step for the message itself, plus at most two insertions on either side.
_MAX_STEPS = 5
_SUMMARY_BATCH_SIZE = 4096
_SUMMARY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", "gaps", *FAULTS, "illegal", "cost"), pa.int64()),
        **dict.fromkeys(("audit", "repaired_sha256"), pa.string()),
    }
)


def _last_non_space_char() -> Column:
    """Return the last non-whitespace character of the text, or an empty string if there is none."""
    return right(rtrim("text", lit(WHITE_SPACE)), lit(1))


def _fingerprint() -> Column:
    return unhex(md5(concat_ws(":", length("role"), "role", "text")))


def _message_symbol() -> Column:
    """Encode a message as a one-character symbol. Duplicate detection is left to the caller."""
    role_initial = left("role", lit(1))
    last_char = _last_non_space_char()
    role_symbol = when(role_initial.isin(*"sua"), role_initial).otherwise(OTHER_ROLE)
    return (
        when(last_char.isin(*".!?"), role_symbol)
        .when(last_char == "", MUST_GO)
        .otherwise(upper(role_symbol))
    )


def _chunk_short_conversations(messages: DataFrame) -> DataFrame:
    """Treat each conversation as one chunk, adding the chunk's ``symbols`` and each message's index (``place``)."""
    turn_window = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    conversation_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_occurrence = array_position("fingerprints", col("fingerprint")) > col(
        "place"
    )
    return (
        messages.withColumn("fingerprint", _fingerprint())
        .withColumn("place", row_number().over(turn_window) - 1)
        .withColumn(
            "fingerprints", collect_list("fingerprint").over(conversation_window)
        )
        .select(
            *messages.columns,
            "place",
            when(is_first_occurrence, _message_symbol())
            .otherwise(MUST_GO)
            .alias("symbol"),
        )
        .select(
            *messages.columns,
            "place",
            array_join(collect_list("symbol").over(conversation_window), "").alias(
                "symbols"
            ),
        )
        .withColumns(
            {
                "serial": col("place"),
                "state": lit(START),
                "end": lit(AT_END),
                "is_last": lit(True),
            }
        )
    )


@dataclass(frozen=True)
class ConversationRepair:
    """Repairs each conversation to an optional system message followed by user/assistant pairs, or to no messages.

    :param chunk_messages: maximum number of messages from one conversation that a task processes together.
    :param fix_up_passes: number of passes after which unconverged chunks are composed by recursive doubling. Like
        ``chunk_messages``, it only affects how the work is divided, never the result.
    """

    costs: EditCosts = field(default_factory=EditCosts)
    chunk_messages: int = 256
    fix_up_passes: int = 3

    def __post_init__(self):
        if min(self.chunk_messages, self.fix_up_passes) < 1:
            raise ValueError("chunk_messages and fix_up_passes must be at least 1.")

    def edits(self, conversations: DataFrame) -> DataFrame:
        """Return one row per message in ``conversations`` (conv_id, turn, role, text), plus one per inserted message.

        The columns are conv_id, position (increasing within a conversation), edit (the initial of Keep, Rerole, Delete
        or Insert), cost, fault, turn, old_role, and the repaired role and text, which are null for deleted messages.
        Inserted messages have empty text. Ties between equal-cost repairs go to the one whose edits sort first.

        A message has at most one fault. In order of precedence: ``blank``, ``duplicate`` (same role and text as an
        earlier message), and ``truncated`` (does not end in one of ``.!?``). The first two are always deleted.

        Messages are ordered by turn with nulls first, then by role and text. Roles are identified by their initial. A
        null role or text is treated as empty, and rows with a null conv_id form one conversation. Repeated rows count
        as duplicates. Texts and conversations are processed in full at any length, and empty input yields no rows.
        """
        short_df, long_df = self._chunked(conversations)
        return self._traced(
            short_df if long_df is None else short_df.unionByName(long_df)
        )

    def report(
        self, conversations: DataFrame, expected_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return :func:`summarize_edits` of :meth:`edits`, summarizing short conversations without another shuffle.

        :param expected_ids: conversations (conv_id) to include even if they have no messages, in which case they are
            reported with zero counts and no edits.
        """
        short_df, long_df = self._chunked(conversations)
        summaries = _summarize_within_partitions(self._traced(short_df))
        if long_df is not None:
            summaries = summaries.union(summarize_edits(self._traced(long_df)))
        return (
            summaries
            if expected_ids is None
            else summaries.unionByName(
                _summarize_missing_conversations(expected_ids, conversations)
            )
        )

    def _chunked(self, conversations: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the chunked messages of short conversations (each within one partition) and of long ones, if any."""
        conv_id = col("conv_id").cast("long")
        messages = conversations.select(
            concat_ws("", conv_id).alias("conversation"),
            conv_id,
            col("turn").cast("long"),
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        )
        message_counts = messages.groupBy("conversation").count()
        with ScratchSpace(conversations.sparkSession, "conversations") as scratch:
            long_keys = scratch.table(
                message_counts.where(col("count") > self.chunk_messages).select(
                    "conversation"
                )
            )
            if long_keys.isEmpty():
                return _chunk_short_conversations(messages), None
            short_df = _chunk_short_conversations(
                exclude_keys(messages, scratch.result(long_keys), "conversation")
            )
            return short_df, self._stitched_chunks(messages, long_keys, scratch)

    def _stitched_chunks(
        self, messages: DataFrame, long_keys: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Chunk and stitch long conversations, returning the same schema as :func:`_chunk_short_conversations`."""
        # Use the source partition id as a salt to distinguish copies of a heavily duplicated row.
        candidates = narrowed_to(messages, long_keys, "conversation").withColumn(
            "origin", spark_partition_id()
        )
        long_messages = skew_aware_join(
            candidates,
            long_keys,
            "conversation",
            spread_by="origin",
            skew_of=messages,
            how="left_semi",
        )
        numbered = number_rows(
            long_messages,
            ["conversation", "turn", "role", "text", "origin"],
            "serial",
            start=0,
        )
        numbered = numbered.withColumn(
            "chunk", expr(f"serial div {self.chunk_messages}")
        )

        encoding_cols = _message_symbol().alias("own"), _fingerprint().alias("hash")
        encoded = scratch.table(numbered.select(*CHUNK_KEY, "serial", *encoding_cols))
        first_occurrences = encoded.groupBy("conversation", "hash").agg(
            F.min("serial").alias("serial"), lit(True).alias("is_new")
        )
        symbol = nvl2("is_new", "own", lit(MUST_GO)).alias("symbol")
        symbols = array_join(
            sort_array(collect_list(struct("serial", symbol)))["symbol"], ""
        )
        chunks = (
            encoded.join(first_occurrences.select("serial", "is_new"), "serial", "left")
            .groupBy(CHUNK_KEY)
            .agg(F.min("serial").alias("first_serial"), symbols.alias("symbols"))
        )
        stitched = scratch.result(
            stitch_chunks(chunks, Lattice(self.costs), self.fix_up_passes, scratch)
        )
        index_in_chunk = (col("serial") - col("first_serial")).cast("int")
        return (
            numbered.join(stitched, CHUNK_KEY)
            .withColumn("place", index_in_chunk)
            .drop("origin", "chunk", "first_serial")
        )

    def _traced(self, messages: DataFrame) -> DataFrame:
        lattice = Lattice(self.costs)

        @arrow_udf("string")
        def decode_edit_steps(indices: pa.Array, *chunk_cols: pa.Array) -> pa.Array:
            scripts = map(
                lru_cache(lattice.script),
                *(column.to_pylist() for column in chunk_cols),
            )
            return pa.array(
                [script[index] for index, script in zip(indices.to_pylist(), scripts)],
                pa.string(),
            )

        decoded = messages.withColumn(
            "steps", decode_edit_steps("place", "symbols", "state", "end", "is_last")
        )
        exploded = decoded.select(
            "*",
            posexplode(regexp_extract_all("steps", lit(".."), 0)).alias("no", "step"),
        )
        edit = left("step", lit(1))
        symbol = substr("symbols", col("place") + 1, lit(1))
        expected_role = when(col("step").endswith("u"), "user").otherwise("assistant")
        is_original = edit != INSERT
        is_truncated = symbol != lower(symbol)
        deletion_reason = when(_last_non_space_char() == "", BLANK).otherwise(DUPLICATE)
        retention_cost = (edit == REROLE).cast(
            "int"
        ) * self.costs.rerole + is_truncated.cast("int") * self.costs.truncated
        cost = (
            when(edit == DELETE, self.costs.delete)
            .when(is_original, retention_cost)
            .otherwise(self.costs.insert)
        )
        return exploded.select(
            "conv_id",
            (col("serial").cast("long") * _MAX_STEPS + col("no")).alias("position"),
            edit.alias("edit"),
            cost.alias("cost"),
            when(
                is_original,
                when(symbol == MUST_GO, deletion_reason).when(is_truncated, TRUNCATED),
            ).alias("fault"),
            when(is_original, col("turn")).alias("turn"),
            when(is_original, col("role")).alias("old_role"),
            when(edit == KEEP, col("role"))
            .when(edit != DELETE, expected_role)
            .alias("role"),
            when(~is_original, "").when(edit != DELETE, col("text")).alias("text"),
        )


def _summarize_conversation(conv_id: int | None, edits: Iterable[tuple]) -> dict:
    counts = Counter()
    audit = bytearray()
    transcript_hash = hashlib.sha256()
    prev_turn = prev_role_initial = None
    for _, edit, cost, fault, turn, role_initial, line in edits:
        audit += edit.encode()
        counts["cost"] += cost
        counts[fault] += 1
        if turn is not None:
            counts["gaps"] += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            prev_turn = turn
        if role_initial is not None:
            counts["illegal"] += (
                prev_role_initial is not None
                and prev_role_initial + role_initial not in _VALID_ROLE_PAIRS
            )
            prev_role_initial = role_initial
        if line is not None:
            transcript_hash.update(b"\n" + line if counts["lines"] else line)
            counts["lines"] += 1
    metadata = {
        "conv_id": conv_id,
        "audit": audit.decode(),
        "repaired_sha256": transcript_hash.hexdigest(),
    }
    return {name: counts[name] for name in _SUMMARY_SCHEMA.names} | metadata


def _summarize_within_partitions(edits: DataFrame) -> DataFrame:
    """Like :func:`summarize_edits`, but requires each conversation to already be in a single partition."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        summaries = (
            _summarize_conversation(*conversation)
            for conversation in groupby(rows, itemgetter(0))
        )
        while summary_batch := list(islice(summaries, _SUMMARY_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(summary_batch, _SUMMARY_SCHEMA)

    configure_arrow_batch_size(edits.sparkSession)
    role_initial = left("old_role", lit(1)).alias("initial")
    line = concat("role", lit(":"), "text").cast("binary").alias("line")
    projected_df = edits.select(
        "conv_id", "edit", "cost", "fault", "turn", role_initial, line, "position"
    )
    sorted_df = projected_df.sortWithinPartitions("conv_id", "position").drop(
        "position"
    )
    return sorted_df.mapInArrow(summarize_partition, from_arrow_schema(_SUMMARY_SCHEMA))


def _summarize_missing_conversations(
    expected_ids: DataFrame, conversations: DataFrame
) -> DataFrame:
    """Return an empty summary for each expected conversation that has no messages."""
    conv_id = col("conv_id").cast("long")
    present_ids = conversations.select(conv_id.alias("present")).distinct()
    missing_ids = (
        expected_ids.select(conv_id)
        .distinct()
        .join(present_ids, conv_id.eqNullSafe(col("present")), "left_anti")
    )
    empty_summary, (_, *metrics) = _summarize_conversation(None, ()), from_arrow_schema(
        _SUMMARY_SCHEMA
    )
    return missing_ids.withColumns(
        {
            metric.name: lit(empty_summary[metric.name]).cast(metric.dataType)
            for metric in metrics
        }
    )


def summarize_edits(edits: DataFrame) -> DataFrame:
    """Aggregate the output of :meth:`ConversationRepair.edits` into one row per conversation.

    The edits may have been written to storage and read back. The columns are conv_id; gaps, the number of missing turns
    between the first and last; one message count per fault; illegal, the number of invalid role transitions; cost;
    audit, the concatenated edit initials; and repaired_sha256, the hash of the repaired ``role:text`` lines.

    SHA-256 must be computed sequentially, so each conversation is streamed through a single task in batches.
    """
    return _summarize_within_partitions(edits.repartition("conv_id"))
