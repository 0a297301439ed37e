"""Parse questions into slots, with follow-ups inheriting slot values from earlier questions.

Every token must match a slot or be a filler word. Unparsed text is reported, so no constraint is silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.assistant import wordings as W
from tierforge.assistant.mentions import (
    DATE,
    NUMBER,
    entry_struct,
    get_tagged_mentions,
    tag_mentions,
    tokenize,
    untagged,
)
from tierforge.assistant.rules import first_keyword_match, whole_phrase_pattern
from tierforge.assistant.semantics import AGGREGATE_WORDS, EXACT, JOIN_KEY, ROWS, TIME
from tierforge.functions.arrays import let
from tierforge.functions.dates import month_start
from tierforge.operators.ordering import SlicedOrder
from tierforge.operators.skew import join_lookup, spread
from tierforge.sources.scratch import stage

_QUESTION_KEY = ["model_path", "question"]
_SLOTS = (
    "measures",
    "aggregate",
    "shape",
    "grouping",
    "ranking",
    "period",
    "clocks",
    "obstacles",
)


def interpret(
    questions: DataFrame,
    vocabulary: DataFrame,
    dimension_values: DataFrame | None = None,
) -> DataFrame:
    """Add slot columns to distinct messages with ``conv_id``, ``turn``, ``question``, ``model_path`` and ``sent_at``.

    - ``figures``: the measure entries, each with its aggregate ``function``.
    - ``shape``, ``dimensions``, the time ``grain``, and a ``ranking`` with its ``top`` and ``direction``.
    - ``conditions``: filters, each with an ``entry``, an ``operator`` and its ``operands``.
    - ``period``: the ``first`` and ``last`` date and the source ``words``; ``clock``: the time column they apply to.
    - ``obstacles``: reasons the question cannot be answered as asked; ``asides``: side remarks that were ignored.
    """
    tagged = tag_mentions(
        spread(questions.select(_QUESTION_KEY).distinct()), vocabulary, dimension_values
    )
    parsed = join_lookup(
        questions, stage(_extract_slots(tagged)), _QUESTION_KEY, nulls_match=True
    )
    parsed = parsed.withColumn(
        "period", _parse_date_range(F.col("period"), F.col("sent_at").cast("date"))
    )
    columns = (
        vocabulary.select("table_name", "column_name").dropna().distinct().collect()
    )
    filled = _forward_fill_slots(
        parsed, SlicedOrder(questions, ["conv_id"], "turn"), columns
    )
    time_entries = vocabulary.filter(F.col("kind") == TIME).groupBy("model_path")
    time_entries = time_entries.agg(
        F.sort_array(F.collect_list(entry_struct())).alias("model_clocks")
    )
    return stage(_resolve_slots(join_lookup(filled, time_entries, ["model_path"])))


def _extract_slots(tagged: DataFrame) -> DataFrame:
    """Extract the slots specified in each question's own text, leaving the others null."""
    tagged = tagged.withColumn("_rest", F.concat(F.lit(" "), "wording", F.lit(" ")))
    for name, pattern in W.PART_PATTERNS.items():
        part_regex = F.lit(f"(?<= )(?:{pattern})(?= )")
        matches = F.array_distinct(F.regexp_extract_all("_rest", part_regex, 0))
        tagged = tagged.withColumns(
            {
                f"_{name}": matches,
                "_rest": F.regexp_replace("_rest", part_regex, F.lit("|")),
            }
        )

    aside_tokens = tokenize(
        F.array_join(F.regexp_extract_all("question", F.lit(W.ASIDE), 0), " ")
    )
    unparsed = F.transform(
        F.regexp_extract_all("_rest", F.lit(r"[^| ][^|]*(?= )"), 0), untagged
    )
    tagged = tagged.withColumns(
        {
            "_left_over": unparsed,
            "_stated": _parse_aggregates(),
            "_remarks": aside_tokens,
        }
    )
    asides = F.filter(
        "_left_over",
        lambda fragment: F.size(F.array_except(F.split(fragment, " "), "_remarks"))
        == 0,
    )
    is_data_request = ~untagged(F.col("wording")).rlike(W.NON_DATA_REQUEST)
    parse_errors = F.concat(
        F.array_except("_left_over", asides), _find_conflicts(is_data_request)
    )
    has_back_reference = F.col("wording").rlike(whole_phrase_pattern(["that"])) & (
        F.size("_measures") == 0
    )
    return tagged.select(
        *_QUESTION_KEY,
        _null_if_empty(F.transform("_measures", _parse_measure)).alias("measures"),
        F.when(F.size("_stated") == 1, F.get("_stated", 0)).alias("aggregate"),
        F.get("_shapes", 0).alias("shape"),
        _parse_grouping().alias("grouping"),
        _parse_ranking().alias("ranking"),
        F.get("_periods", 0).alias("period"),
        _null_if_empty(
            get_tagged_mentions(_concat_parts("_times", "_groups"), "t")["entry"]
        ).alias("clocks"),
        F.concat(
            F.transform("_bounds", _parse_comparison),
            F.flatten(F.transform("_choices", _choices)),
        ).alias("conditions"),
        _null_if_empty(parse_errors).alias("obstacles"),
        asides.alias("asides"),
        is_data_request.alias("is_for_data"),
        F.col("wording").rlike(whole_phrase_pattern(["compare"])).alias("compares"),
        (F.col("wording").rlike(W.FOLLOW_UP) | has_back_reference).alias("follows"),
    )


def _concat_parts(*parts: str) -> Column:
    return F.concat_ws(" | ", *parts)


def _null_if_empty(values: Column) -> Column:
    return let(values, lambda arr: F.when(F.size(arr) > 0, arr))


def _map_phrases(phrases: Column, keyword_map: dict[str, tuple[str, ...]]) -> Column:
    return F.array_distinct(
        F.array_compact(
            F.transform(
                phrases, lambda phrase: first_keyword_match(phrase, keyword_map)
            )
        )
    )


def _parse_aggregates() -> Column:
    """Parse the requested aggregates. Without a ranking, superlatives count too: 'the highest temperature' means max."""
    extremes = F.when(
        F.size("_ranked") == 0, _map_phrases(F.col("_superlatives"), W.EXTREMES)
    ).otherwise(F.array())
    return F.array_union(
        _map_phrases(F.concat("_measures", "_aggregates"), W.AGGREGATES), extremes
    )


def _parse_measure(phrase: Column) -> Column:
    """Parse a measure and its aggregate. 'How many' means sum for exact numerics, such as units, and count otherwise."""
    entry = F.get(get_tagged_mentions(phrase, "mc"), 0)["entry"]
    implied_aggregate = F.when(
        F.size("_counting") > 0,
        F.when(entry["holds"] == EXACT, "sum").otherwise("count"),
    )
    return F.struct(
        entry.alias("entry"),
        F.coalesce(first_keyword_match(phrase, W.AGGREGATES), implied_aggregate).alias(
            "function"
        ),
    )


def _parse_grouping() -> Column:
    text = _concat_parts("_ranked", "_groups")
    grain = F.coalesce(
        first_keyword_match(text, W.GRAINS), F.when(F.size("_trends") > 0, "day")
    )
    # "Which kiln" ranks machines of that type, so it implies the machine dimension.
    machine_entry = F.get("mentions", 0)["entry"]
    for name, value in {
        "label": "machine",
        "column": JOIN_KEY,
        "expression": JOIN_KEY,
        "holds": EXACT,
    }.items():
        machine_entry = machine_entry.withField(name, F.lit(value))
    implied_dimension = F.when(F.array_contains("_ranked", "which"), machine_entry)
    dimensions = F.array_append(
        get_tagged_mentions(text, "dn")["entry"], implied_dimension
    )
    grouping = F.struct(
        F.array_distinct(F.array_compact(dimensions)).alias("dimensions"),
        grain.alias("grain"),
        F.col("_unknown_groups").alias("unknown"),
    )
    return F.when(
        _concat_parts("_ranked", "_groups", "_trends", "_unknown_groups") != "",
        grouping,
    )


def _parse_ranking() -> Column:
    count_text = F.regexp_extract(_concat_parts("_ranked"), f"(?:^| )({W.COUNT}) ", 1)
    top_n = F.coalesce(
        count_text.try_cast("int"),
        F.greatest(F.array_position(F.lit(W.NUMBER_WORDS), count_text), F.lit(1)),
    )
    direction = F.coalesce(
        *(
            first_keyword_match(_concat_parts(part), W.DIRECTIONS)
            for part in ("_superlatives", "_ranked")
        )
    )
    return F.when(
        F.size("_ranked") > 0,
        F.struct(top_n.alias("top"), direction.alias("direction")),
    )


def _build_condition(
    entry: Column,
    operator: Column,
    operands: Column,
    ignore_case: bool | Column = False,
) -> Column:
    fields = {
        "entry": entry,
        "operator": operator,
        "ignores_case": F.lit(ignore_case),
        "operands": operands,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _parse_comparison(phrase: Column) -> Column:
    operator = F.coalesce(first_keyword_match(phrase, W.COMPARISONS), F.lit("BETWEEN"))
    operands = F.regexp_extract_all(phrase, F.lit(f" ({NUMBER})"), 1)
    return _build_condition(
        F.get(get_tagged_mentions(phrase, "m"), 0)["entry"], operator, operands
    )


def _choices(phrase: Column) -> Column:
    """Parse IN / NOT IN conditions. Known values use the table's spelling; a number or code must follow its dimension name."""
    operator = F.when(
        phrase.rlike(whole_phrase_pattern(W.NEGATIONS)), "NOT IN"
    ).otherwise("IN")
    value_conditions = F.transform(
        get_tagged_mentions(phrase, "v"),
        lambda mention: _build_condition(mention["entry"], operator, mention["values"]),
    )
    dimension = F.get(get_tagged_mentions(phrase, "dn"), 0)["entry"]
    literals = F.regexp_extract_all(
        F.upper(phrase), F.lit(f"(?i) ({W.WHOLE_NUMBER}|{W.CODE})"), 1
    )
    literal_conditions = F.array(
        _build_condition(dimension, operator, literals, dimension["holds"] != EXACT)
    )
    return F.when(phrase.contains("v#"), value_conditions).otherwise(literal_conditions)


def _find_conflicts(is_data_request: Column) -> Column:
    """Return the phrases that were parsed but cannot all be satisfied, and flag non-data requests."""
    is_unranked = F.size("_ranked") == 0
    has_multiple_aggregates = F.size("_stated") > 1
    requires_ranking = F.size(
        _map_phrases(F.col("_superlatives"), W.EXTREMES)
    ) < F.size("_superlatives")

    def is_cross_dimension_or(phrase: Column) -> Column:
        return phrase.contains(" or ") & (
            F.size(F.array_distinct(get_tagged_mentions(phrase, "v")["entry"])) > 1
        )

    conflicts = {
        "_periods": F.size("_periods") > 1,
        "_shapes": F.size(_map_phrases(F.col("_shapes"), W.SHAPES)) > 1,
        "_groups": F.size(
            _map_phrases(F.split(_concat_parts("_groups", "_ranked"), " "), W.GRAINS)
        )
        > 1,
        "_superlatives": (F.size("_superlatives") > 1)
        | (is_unranked & (has_multiple_aggregates | requires_ranking)),
        "_aggregates": has_multiple_aggregates,
        "_choices": F.exists("_choices", is_cross_dimension_or),
    }
    conflicting_phrases = (
        F.when(has_conflict, untagged(F.array_join(part, " and ")))
        for part, has_conflict in conflicts.items()
    )
    return F.array_remove(
        F.array_compact(
            F.array(
                *conflicting_phrases,
                F.when(~is_data_request, "a request for action or advice"),
            )
        ),
        "",
    )


def _parse_date_range(phrase: Column, today: Column) -> Column:
    """Resolve a phrase to an inclusive range of calendar dates. An unbounded end is null."""
    dates = F.transform(
        F.regexp_extract_all(phrase, F.lit(DATE), 0), lambda text: text.try_cast("date")
    )
    day = F.when(phrase.endswith("yesterday"), F.date_sub(today, 1)).when(
        phrase.endswith("today"), today
    )
    day = F.coalesce(day, F.get(dates, 0))
    week_start = F.trunc(today, "week")
    first_of_month = month_start(today)
    ranges_by_prefix = {
        "last month": (F.add_months(first_of_month, -1), F.date_sub(first_of_month, 1)),
        "this month": (first_of_month, F.last_day(today)),
        "last week": (F.date_sub(week_start, 7), F.date_sub(week_start, 1)),
        "this week": (week_start, F.date_add(week_start, 6)),
        "past week": (F.date_sub(today, 7), F.date_sub(today, 1)),
        r"(from|between) \S+ ": (day, F.get(dates, 1)),
        "since|from": (day, None),
        "after": (F.date_add(day, 1), None),
        "before": (None, F.date_sub(day, 1)),
        "until|through": (None, day),
        "": (day, day),
    }

    def build_range(start: Column | None, end: Column | None) -> Column:
        is_valid = F.forall(dates, lambda date: date.isNotNull()).alias("exists")
        return F.struct(
            F.lit(start).cast("date").alias("first"),
            F.lit(end).cast("date").alias("last"),
            is_valid,
        )

    date_range = F.coalesce(
        *(
            F.when(phrase.rlike(f"^({prefix})"), build_range(*bounds))
            for prefix, bounds in ranges_by_prefix.items()
        )
    )
    return date_range.withField("words", phrase)


def _forward_fill_slots(
    questions: DataFrame, order: SlicedOrder, columns: list[tuple[str, str]]
) -> DataFrame:
    """Forward-fill slots per conversation. A standalone question resets all; a follow-up overrides only those it sets.

    The conditions on each column are treated as a separate slot.
    """

    def get_column_conditions(table_name: str, column_name: str) -> Column:
        return _null_if_empty(
            F.filter(
                "conditions",
                lambda c: (c.entry["table"] == table_name)
                & (c.entry["column"] == column_name),
            )
        )

    def build_slot_update(value: Column) -> Column:
        return F.when(
            ~F.col("follows") | value.isNotNull(),
            F.struct("turn", value.alias("value")),
        )

    condition_slots = {
        f"_on_{index}": get_column_conditions(*column_key)
        for index, column_key in enumerate(sorted(columns))
    }
    has_enough_measures = ~(
        first_keyword_match(F.col("shape"), W.SHAPES).eqNullSafe(W.RELATION)
        & (F.array_size("measures") == 1)
    )
    topic = F.when(
        has_enough_measures & F.col("measures").isNotNull(),
        F.struct("turn", F.col("measures").alias("value")),
    )
    slot_updates = {
        **{
            name: build_slot_update(F.col(name)) for name in (*_SLOTS, *condition_slots)
        },
        "first_model": F.when(
            ~F.col("follows"), F.struct("turn", F.col("model_path").alias("value"))
        ),
        "topic": topic,
    }
    filled = order.annotate(
        questions.withColumns(condition_slots),
        running_max={f"{name}_set": update for name, update in slot_updates.items()},
    )
    active_conditions = [
        F.coalesce(f"{name}_set.value", F.array()) for name in condition_slots
    ]
    return filled.select(
        *(
            name
            for name in questions.columns
            if name not in (*_SLOTS, "conditions", "follows")
        ),
        *(
            F.col(f"{name}_set.value").alias(name)
            for name in slot_updates
            if name not in condition_slots
        ),
        F.concat(F.slice("conditions", 1, 0), *active_conditions).alias("conditions"),
    )


def _resolve_slots(questions: DataFrame) -> DataFrame:
    """Apply the model's defaults, then derive the fields and validation errors that depend on multiple slots."""
    shape = F.coalesce(first_keyword_match(F.col("shape"), W.SHAPES), F.lit(W.SUMMARY))
    empty_array = F.array()
    # "Any correlation with defects?" takes its second measure from the current topic.
    needs_second_measure = (shape == W.RELATION) & (F.array_size("measures") == 1)
    measures = F.coalesce(
        F.when(needs_second_measure, F.concat("measures", F.slice("topic", 1, 1))),
        "measures",
        empty_array,
    )

    def resolve_aggregate(measure: Column) -> Column:
        aggregate = F.coalesce(
            "aggregate", measure["function"], measure["entry"]["aggregate"]
        )
        is_row_sum = (measure["entry"]["holds"] == ROWS) & (aggregate == "sum")
        return measure.withField(
            "function", F.when(is_row_sum, "count").otherwise(aggregate)
        )

    def merge_operands(condition: Column) -> Column:
        matching = F.filter(
            "conditions",
            lambda other: other.dropFields("operands")
            == condition.dropFields("operands"),
        )
        operands = F.sort_array(F.array_distinct(F.flatten(matching["operands"])))
        is_membership_test = condition["operator"].endswith("IN")
        return F.when(
            is_membership_test, condition.withField("operands", operands)
        ).otherwise(condition)

    questions = questions.withColumns(
        {
            "figures": F.array_distinct(F.transform(measures, resolve_aggregate)),
            "conditions": F.array_distinct(F.transform("conditions", merge_operands)),
        }
    )
    first_measure = F.get("figures", 0)
    time_entries = F.concat(F.coalesce("clocks", empty_array), "model_clocks")
    compared_conditions = F.filter(
        "conditions",
        lambda c: F.col("compares") & (c.operator == "IN") & (F.size(c.operands) > 1),
    )
    # A non-additive measure such as temperature has no share of a total, so its breakdown is a per-group summary.
    use_summary = F.col("shape").eqNullSafe("breakdown") & ~first_measure[
        "function"
    ].isin("sum", "count")
    use_summary |= (shape == W.FREQUENCY) & (first_measure["entry"]["holds"] == ROWS)
    questions = questions.withColumns(
        {
            "shape": F.when(use_summary, W.SUMMARY).otherwise(shape),
            "dimensions": F.coalesce(
                "grouping.dimensions", compared_conditions["entry"]
            ),
            "grain": F.col("grouping.grain"),
            "clock": F.get(
                F.filter(
                    time_entries,
                    lambda entry: entry["table"] == first_measure["entry"]["table"],
                ),
                0,
            )["expression"],
        }
    )
    errors = F.concat(
        *(F.coalesce(name, empty_array) for name in ("obstacles", "grouping.unknown")),
        _find_slot_mismatches(),
    )
    intermediate_columns = (
        "measures",
        "aggregate",
        "grouping",
        "clocks",
        "model_clocks",
        "compares",
        "first_model",
        "topic",
    )
    return questions.withColumn("obstacles", errors).drop(*intermediate_columns)


def _find_slot_mismatches() -> Column:
    shape = F.col("shape")
    measures = F.col("figures")
    measure_count = F.size("figures")
    group_key_count = F.size("dimensions") + F.col("grain").isNotNull().cast("int")
    is_ranked = F.col("ranking").isNotNull()
    is_non_summary = shape != W.SUMMARY
    has_row_count = F.array_contains(measures["entry"]["holds"], ROWS)

    def has_unsupported_aggregate(measure: Column) -> Column:
        is_valid_row_count = F.when(
            measure["entry"]["holds"] == ROWS, measure["function"] == "count"
        )
        return ~F.coalesce(
            is_valid_row_count, measure["function"].isin(*AGGREGATE_WORDS), F.lit(False)
        )

    needs_time_column = (
        F.col("grain").isNotNull() | F.col("period").isNotNull() | (shape == W.LISTING)
    )
    has_extra_aggregate = F.col("aggregate").isNotNull() & ~(
        (shape == W.SHARE) & (F.col("aggregate") == "sum")
    )
    mismatches = {
        "a follow-up under another model": ~F.col("first_model").eqNullSafe(
            F.col("model_path")
        ),
        "measures of different tables": F.size(
            F.array_distinct(measures["entry"]["table"])
        )
        > 1,
        "an aggregate that the measure does not have": ~is_non_summary
        & F.exists(measures, has_unsupported_aggregate),
        "a time that the model does not have": needs_time_column
        & F.col("clock").isNull(),
        "a date that does not exist": ~F.col("period.exists"),
        "a ranking that is not of one figure by one group": is_ranked
        & (is_non_summary | (group_key_count != 1)),
        "a correlation that is not of two measures": (shape == W.RELATION)
        & (measure_count != 2),
        "more than one measure": shape.isin(W.SPREAD, W.SHARE, W.FREQUENCY)
        & (measure_count > 1),
        "figures of figures": is_non_summary
        & (has_extra_aggregate | (has_row_count & (shape != W.SHARE))),
        "a share without its parts": (shape == W.SHARE)
        & (group_key_count == 0)
        & (F.size("conditions") == 0),
    }
    return F.array_compact(
        F.array(
            *(
                F.when((measure_count > 0) & is_mismatch, reason)
                for reason, is_mismatch in mismatches.items()
            )
        )
    )
