"""Format preference pairs for training, using only built-in DataFrame functions.

The prompt is the common prefix of turns in the chosen and rejected conversations, and is rendered
once. The remaining turns on each side form a completion, with a loss mask marking the characters
to train on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.texts import sanitize_text
from spokeflow.scaling.joins import Lookup, join_lookup
from spokeflow.sources.scratch import materialize_as_parquet

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns and computing their loss masks.

    Each turn renders as `before_role`, its role, `after_role`, its text, `end_of_turn` and
    `separator`. The loss covers the text and `end_of_turn` of turns with a role in `trained_roles`.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            header = F.lit(self.before_role), turn.role, F.lit(self.after_role)
            return F.concat(
                *header, turn.text, F.lit(self.end_of_turn + self.separator)
            )

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask of the rendered turns as [`start`, `end`) spans in code points."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc.length
                + len(self.before_role + self.after_role)
                + F.length(turn.role)
            )
            end = start + F.length(turn.text) + len(self.end_of_turn)
            extended_spans = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(
                turn.role.isin(*self.trained_roles), extended_spans
            ).otherwise(acc.spans)
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial_state = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial_state, accumulate_spans).spans


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Render two tables of turns (`pair_id`, `turn`, `role`, `text`) as preference examples.

    Output columns are `pair_id`, `part`, `n_prompt_turns`, `prompt`, `chosen`, `rejected`,
    `chosen_mask` and `rejected_mask`. Turns are matched by number, and the prompt ends before the
    first turn that differs in role or text or is missing from one side. Identical conversations
    have empty completions, and a pair with only one side has an empty prompt.

    Each pair produces one row (part 0) unless its turn numbers reach `turns_per_part`. Longer pairs
    are split into further parts, so conversation length is unlimited. Concatenating the parts in
    order gives the full text, and mask offsets are relative to each row.

    A null role or text is treated as empty, and rows with a null `pair_id` or `turn` are dropped.
    Duplicate turn numbers on one side are resolved by keeping the minimum (role, text). Other
    columns are ignored.
    """
    message = F.struct(
        sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    )
    chosen_turns, rejected_turns = (
        df.select("pair_id", F.col("turn").cast("long"), message.alias(side)).dropna()
        for side, df in zip(_SIDES, (chosen, rejected))
    )
    turns = (
        _merge_duplicate_turns(
            chosen_turns.unionByName(rejected_turns, allowMissingColumns=True)
        )
        .withColumn("part", F.expr(f"turn DIV {turns_per_part}"))
        # Both aggregations reuse this partitioning, so the texts are shuffled only once.
        .repartition("pair_id", "part")
        .groupBy("pair_id", "part", "turn")
        .agg(*_min_per_side())
        .selectExpr("*", "chosen <=> rejected AS same")
        # Store turns that are identical on both sides only once.
        .withColumn("rejected", F.expr("if(same, NULL, rejected)"))
    )
    parts = turns.groupBy("pair_id", "part").agg(
        F.expr(
            "sort_array(collect_list(struct(turn, same, chosen, rejected))) AS turns"
        ),
        F.expr("min(turn) FILTER (WHERE NOT same) AS own_fork"),
    )
    parts = materialize_as_parquet(parts, "preference-parts")
    pair_stats = parts.groupBy("pair_id").agg(
        F.expr("min(own_fork) fork"), F.expr("count(*) n")
    )
    parts = join_lookup(
        parts, pair_stats.filter("n > 1").drop("n"), ["pair_id"], "left"
    )

    completion_turns_sql = "filter(turns, t -> t.turn >= nvl(fork, own_fork))"
    examples = parts.selectExpr(
        "pair_id",
        "part",
        "filter(turns, t -> nvl(t.turn < nvl(fork, own_fork), true)).chosen AS prompt",
        f"array_compact({completion_turns_sql}.chosen) AS chosen",
        f"array_compact(transform({completion_turns_sql}, t -> if(t.same, t.chosen, t.rejected))) rejected",
    )
    return examples.select(
        "pair_id",
        "part",
        F.size("prompt").alias("n_prompt_turns"),
        *(template.render(F.col(name)).alias(name) for name in ("prompt", *_SIDES)),
        *(template.mask(F.col(side)).alias(f"{side}_mask") for side in _SIDES),
    )


def _merge_duplicate_turns(turns: DataFrame) -> DataFrame:
    """Reduce each (`pair_id`, `turn`) to at most two rows to bound the size of a part.

    Duplicates are detected from the key columns alone, and only the affected rows are aggregated.
    """
    key_cols = ["pair_id", "turn"]
    duplicate_keys = Lookup.of(
        turns.groupBy(*key_cols).count().filter(f"count > {len(_SIDES)}").drop("count")
    )
    if duplicate_keys.rows.isEmpty():
        return turns
    merged = (
        duplicate_keys.join(turns, key_cols, "semi")
        .groupBy(*key_cols)
        .agg(*_min_per_side())
    )
    return duplicate_keys.join(turns, key_cols, "anti").unionByName(merged)


def _min_per_side() -> list[Column]:
    return [F.min(side).alias(side) for side in _SIDES]
