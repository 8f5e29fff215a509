"""Format pairs of chosen and rejected conversations as preference training examples.

The common prefix of turns is the prompt, which is rendered and tokenized once. The remaining turns on each side form
its completion, with a loss mask that is true for assistant tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.llm.arrays import to_byte_buffers, to_list_array, lengths_to_offsets
from fleettune.llm.bpe import SLICE_BYTES
from fleettune.llm.tasks import Batches, Columns, map_partitions, rebatch_by_size
from fleettune.llm.vocabulary import ID_TYPE
from fleettune.operators.joins import join_aggregate
from fleettune.sources.scratch import materialize

TURNS_PER_ROW = 1024

_SECTIONS = ("prompt", "chosen", "rejected")
_EXAMPLE_SCHEMA = """
    conv_id bigint, part bigint, prompt_turns int, prompt string, prompt_ids array<int>,
    chosen string, chosen_ids array<int>, chosen_mask array<boolean>,
    rejected string, rejected_ids array<int>, rejected_mask array<boolean>
"""


class Encoder(Protocol):
    """Tokenizer interface, as implemented by ``bpe.Codec``. Instances are serialized and sent to the executors."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value of little-endian uint32 token ids."""


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML-style template. Each turn renders as start marker, role, newline, text, end marker, newline.

    Marker ids are inserted directly, bypassing the encoder. Choose ids that the encoder never returns, so that text
    containing a literal marker cannot inject a turn. The loss mask covers the text and end marker of turns whose role
    is in ``trained_roles``.
    """

    start_id: int
    end_id: int
    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    encoder: Encoder,
    template: ChatTemplate,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Build one example per ``conv_id`` from two DataFrames with ``conv_id``, ``turn``, ``role`` and ``text``.

    The output has ``prompt``, ``prompt_turns`` and ``prompt_ids``, plus text, ``_ids`` and ``_mask`` columns for both
    ``chosen`` and ``rejected``. The prompt ends before the first turn that differs in role or text, or is missing from
    one side. Identical conversations have empty completions, and a conversation present on only one side has an empty
    prompt.

    To bound row size, long conversations are split into multiple rows, where ``part`` is the turn number divided by
    ``turns_per_row``. Concatenate the columns in ``part`` order to reconstruct the example.

    Null text is treated as empty and a null role as "unknown". Rows with a null ``conv_id`` or ``turn`` are dropped.
    Duplicate turns within a side are resolved by keeping the longest text, with ties broken by the highest hash. Other
    columns are ignored.
    """
    turns = _select_turns(chosen, "chosen").union(_select_turns(rejected, "rejected"))
    versions = turns.groupBy("conv_id", "turn", "side").agg(
        F.max("version").alias("best"), F.min("version").alias("worst")
    )
    versions = materialize(versions)
    conflicts = versions.filter(F.col("best") != F.col("worst")).drop("worst")
    sides_match = (F.count("*") == 2) & (F.min("best") == F.max("best"))
    mismatched_turns = (
        versions.groupBy("conv_id", "turn")
        .agg(sides_match.alias("agreed"))
        .filter(~F.col("agreed"))
    )
    divergence_points = mismatched_turns.groupBy("conv_id").agg(
        F.min("turn").alias("fork")
    )

    # The steps above compare hashes only, so each text is shuffled once, and prompt text for just one side.
    turns = join_aggregate(turns, conflicts, ["conv_id", "turn", "side"], "left")
    turns = join_aggregate(
        turns.filter(F.coalesce("best", "version") == F.col("version")),
        divergence_points,
        ["conv_id"],
        "left",
    )
    section = F.when(F.col("turn") >= F.col("fork"), F.col("side")).when(
        F.col("side") == "chosen", "prompt"
    )
    grouped = turns.filter(section.isNotNull()).groupBy(
        "conv_id", F.expr(f"turn div {turns_per_row}").alias("part")
    )
    turns_by_part = grouped.agg(
        F.sort_array(
            F.collect_set(F.struct("turn", section.alias("section"), "role", "text"))
        ).alias("turns")
    )

    size = F.aggregate(
        "turns",
        F.lit(0),
        lambda acc, turn: acc + F.octet_length(turn.text) + len(template.start),
    )
    build_examples = partial(_build_examples, encoder=encoder, template=template)
    return map_partitions(
        turns_by_part.withColumn("size", size), build_examples, _EXAMPLE_SCHEMA
    )


def _select_turns(conversations: DataFrame, side: str) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    version = F.struct(
        F.octet_length(text).alias("bytes"), F.xxhash64(role, text).alias("hash")
    )
    key_cols = [F.col(name).cast("bigint") for name in ("conv_id", "turn")]
    columns = [
        *key_cols,
        F.lit(side).alias("side"),
        role.alias("role"),
        text.alias("text"),
        version.alias("version"),
    ]
    return conversations.select(columns).dropna(subset=["conv_id", "turn"])


def _build_examples(
    batches: Batches, encoder: Encoder, template: ChatTemplate
) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, "size", SLICE_BYTES):
        _, sections, roles, texts = batch["turns"].flatten().flatten()
        rendered = pc.binary_join_element_wise(
            template.start, roles, "\n", texts, template.end, "\n", ""
        )
        ids, mask, token_counts = _tokenize_turns(roles, texts, encoder, template)

        columns = []
        turn_offsets = lengths_to_offsets(batch["turns"].value_lengths().to_numpy())
        for section in _SECTIONS:
            in_section = np.asarray(pc.equal(sections, section))
            token_in_section, offsets = (
                in_section.repeat(token_counts),
                lengths_to_offsets(in_section)[turn_offsets],
            )
            token_offsets = lengths_to_offsets(token_counts[in_section])[offsets]
            text = pc.binary_join(
                to_list_array(rendered.filter(in_section), offsets), ""
            )
            section_ids, section_mask = (
                to_list_array(values[token_in_section], token_offsets)
                for values in (ids, mask)
            )
            columns += (
                [np.diff(offsets), text, section_ids]
                if section == "prompt"
                else [text, section_ids, section_mask]
            )
        yield batch["conv_id"], batch["part"], *columns


def _tokenize_turns(
    roles: pa.Array, texts: pa.Array, encoder: Encoder, template: ChatTemplate
) -> tuple[np.ndarray, ...]:
    """Return the concatenated token ids and loss mask of all turns, and the token count of each turn."""
    headers = encoder.encode(pc.binary_join_element_wise(roles, "\n", ""))
    bodies = encoder.encode(texts)
    start, end = (
        np.array(marker_id, ID_TYPE).tobytes()
        for marker_id in (template.start_id, template.end_id)
    )
    newline = encoder.encode(pa.array(["\n"]))[0].as_py()
    data, _ = to_byte_buffers(
        pc.binary_join_element_wise(start, headers, bodies, end, newline, b"")
    )

    lengths_with_marker = [
        pc.binary_length(segment).to_numpy() + ID_TYPE.itemsize
        for segment in (headers, bodies)
    ]
    token_counts = (
        np.column_stack([*lengths_with_marker, np.full(len(roles), len(newline))])
        // ID_TYPE.itemsize
    )
    is_trained = np.asarray(
        pc.is_in(roles, pa.array(template.trained_roles, pa.string()))
    )
    mask = np.outer(is_trained, [False, True, False]).repeat(token_counts.ravel())
    return data.view(ID_TYPE).astype(np.int32), mask, token_counts.sum(axis=1)
