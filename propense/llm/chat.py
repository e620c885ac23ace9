"""Chat formatting in Spark SQL: apply a chat template to turns, add loss masks and validate the role order.

Conversations are split into chunks by turn number, so a full conversation is never collected into one row. Each chunk
is run through the template's state machine from every start state, and the resulting transition tables are composed to
validate the conversation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propense.llm.chat_template import FAILED_STATE, INSTRUCT_TEMPLATE, ChatTemplate
from propense.llm.texts import sanitize_text

TURNS_PER_CHUNK = 256

_MAX_LONG = 2**63 - 1


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    piece_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows into one row per conversation and chunk of ``piece_turns`` turn numbers.

    Each row has conv_id, the chunk index ``piece``, the (text, loss) ``segments`` and their concatenated ``text``. It
    also has three conversation-level columns: ``n_pieces`` (the chunk count), ``n_valid_turns`` (the number of turns
    before the first out-of-order role) and ``valid`` (the roles are in order and end in a final state). Invalid
    conversations are still formatted.

    A null text or role is treated as empty, and rows with a null conv_id form one conversation. Null turn numbers sort
    last. Rows with the same turn number, including duplicates, are all kept in one chunk, ordered by role and text.
    """
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_LONG))
    keyed_turns = turns.select(
        F.struct(
            "conv_id",
            F.call_function("div", turn_number, F.lit(piece_turns)).alias("piece"),
        ).alias("key"),
        turn_number.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    segments = F.flatten(
        F.transform("turns", lambda turn: template.segments(turn["role"], turn["text"]))
    )
    return (
        _group_turns_by_chunk(keyed_turns, "role", "text")
        .join(
            _validate_conversations(
                _group_turns_by_chunk(keyed_turns, "role"), template
            ),
            "key",
        )
        .select(
            "key.*", "n_pieces", "valid", "n_valid_turns", segments.alias("segments")
        )
        .withColumn("text", F.array_join("segments.text", ""))
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse :func:`format_chats` output and compute per-conversation sizes and checksums to verify against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_sha256`` and ``loss_chars``
    cover the unescaped text under the loss mask. SHA-256 digests cannot be merged across chunks, so unlike formatting,
    this collects the full text of a multi-chunk conversation into one row, which limits it to 2 GB.
    """
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    parsed = formatted.withColumns(
        {"turns": template.parse(F.col("text")), "loss": template.unescape(loss_text)}
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )

    def digest(text: Column) -> Column:
        part = (
            F.when(F.col("n_pieces") == 1, F.sha2(text, 256))
            .otherwise(text)
            .alias("part")
        )
        concatenated = F.array_join(
            F.sort_array(F.collect_list(F.struct("piece", part)))["part"], ""
        )
        return F.when(F.count("*") == 1, concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.bool_and("valid").alias("valid"),
    )


def _group_turns_by_chunk(keyed_turns: DataFrame, *fields: str) -> DataFrame:
    return keyed_turns.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("turn", *fields))).alias("turns")
    )


def _validate_conversations(chunks: DataFrame, template: ChatTemplate) -> DataFrame:
    """Validate each conversation's role order. Results are keyed by chunk so that the text is shuffled only once."""
    states = [*template.transitions, FAILED_STATE]

    def make_accumulator(state: Column, n_transitions: Column | int) -> Column:
        return F.struct(
            state.alias("state"), F.lit(n_transitions).cast("bigint").alias("moves")
        )

    def apply_turn(acc: Column, role: Column) -> Column:
        state = template.next_state(acc["state"], role)
        return make_accumulator(
            state, acc["moves"] + (state != FAILED_STATE).cast("int")
        )

    def apply_chunk(acc: Column, chunk: Column) -> Column:
        result = F.get(
            chunk["runs"], F.array_position(F.lit(states), acc["state"]).cast("int") - 1
        )
        return make_accumulator(result["state"], acc["moves"] + result["moves"])

    transition_table = F.transform(
        F.lit(states),
        lambda state: F.aggregate("turns.role", make_accumulator(state, 0), apply_turn),
    )
    conversations = chunks.groupBy("key.conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct("key", transition_table.alias("runs")))
        ).alias("chain")
    )
    validated = conversations.select(
        "chain",
        F.aggregate("chain", make_accumulator(F.lit(states[0]), 0), apply_chunk).alias(
            "end"
        ),
    )
    return validated.select(
        F.explode("chain.key").alias("key"),
        F.size("chain").alias("n_pieces"),
        F.col("end.state").isin(list(template.final_states)).alias("valid"),
        F.col("end.moves").alias("n_valid_turns"),
    )
