"""English keywords and regex patterns for parsing questions after their mentions have been tagged."""

from __future__ import annotations

from collections.abc import Iterable

from tierforge.assistant.mentions import DATE, NUMBER
from tierforge.assistant.rules import (
    CHART_KEYWORDS,
    HISTOGRAM,
    PIE,
    SCATTER,
    whole_phrase_pattern,
)


def any_of(*groups: Iterable[str]) -> str:
    return f"(?:{'|'.join(phrase for group in groups for phrase in group)})"


# Supported query shapes.
RELATION = "relation"
SPREAD = "spread"
SHARE = "share"
FREQUENCY = "frequency"
LISTING = "listing"
SUMMARY = "summary"

SHAPES = {
    RELATION: (*CHART_KEYWORDS[SCATTER], "correlated?", "versus", "vs"),
    SPREAD: (*CHART_KEYWORDS[HISTOGRAM], "range", "vary"),
    SHARE: (*CHART_KEYWORDS[PIE], "share"),
    FREQUENCY: ("how often", "how many times"),
    LISTING: ("underlying", "raw", r"(?:all|every) c#\d+ of"),
}
AGGREGATES = {
    "avg": ("average", "avg", "mean"),
    "sum": ("total", "sum"),
    "max": ("maximum", "max", "peak"),
    "min": ("minimum", "min"),
}
EXTREMES = {"max": ("highest", "largest", "greatest"), "min": ("lowest", "smallest")}
DIRECTIONS = {
    "highest": (*EXTREMES["max"], "most", "top"),
    "lowest": (*EXTREMES["min"], "least", "fewest", "bottom"),
}
COMPARISONS = {
    ">=": ("at least", "no less than", ">="),
    "<=": ("at most", "no more than", "up to", "<="),
    ">": (
        "above",
        "over",
        "more than",
        "greater than",
        "higher than",
        "exceeding",
        "exceeds",
        "exceeded",
        ">",
    ),
    "<": ("below", "under", "less than", "lower than", "<"),
    "=": ("exactly", "equal to", "equals", "="),
}
GRAINS = {
    "hour": ("hours?", "hourly"),
    "day": ("days?", "daily", r"t#\d+"),
    "week": ("weeks?", "weekly"),
    "month": ("months?", "monthly"),
}
NEGATIONS = (
    "except",
    "excluding",
    "without",
    "other than",
    "apart from",
    "all but",
    "but not",
    "not",
)
NUMBER_WORDS = "one two three four five six seven eight nine ten".split()

# Filler words in a data request. Any other word not matched by PART_PATTERNS is reported as ignored.
STOP_WORDS = """
    a about again against all also an and any are at be been between by can chart come comes compare could data did
    display do does fall falls figures for from get give had has have hello hey hi how i in instead is its just list
    making me much need now of ok okay on one only overall parts please plot quick return runs same see show tell
    thank thanks that the their then there to us values want was we were what whats when where while wide with
    you""".split()

GREETING = r"(?:(?:hi|hello|hey|ok|okay|thanks|please|quick one) )*"
FOLLOW_UP = rf"^{GREETING}(?:and|now|only|just|what about|how about) |(?:^| )(?:same|again|instead)(?: |$)"

# Requests for an action or advice are not data requests, even if they mention measures.
_COMMAND_VERBS = "log lower open order pause raise set start stop turn".split()
_ACTION_OR_ADVICE = """
    action advise delete drop email recommend restart schedule send should shut suggestion ticket why wise
    worth""".split()
NON_DATA_REQUEST = f"(?:^| here ){GREETING}{any_of(_COMMAND_VERBS)} |{whole_phrase_pattern(_ACTION_OR_ADVICE)}"

# Side remarks: text in parentheses, a trailing "re <subject>", or a speaker introduction.
ASIDE = r"(?i)\([^()]*\)|\bre\s+\S+(?=\W*(?:please)?\W*$)|^[^.?]*\bhere\."

_MEASURE, _ANY_MEASURE, _DIMENSION, _VALUE = (
    r"m#\d+",
    r"[mc]#\d+",
    r"[dn]#\d+",
    r"v#\d+",
)
_AGGREGATE = any_of(*AGGREGATES.values())
_SUPERLATIVE = any_of(*DIRECTIONS.values())
_NEGATION = any_of(NEGATIONS)
_GROUPABLE = rf"(?:{_DIMENSION}(?! \d)|t#\d+|hours?|days?|weeks?|months?)"
_OPTIONAL_COPULA = "(?: (?:is|was|are|were|of))?"
_SUPERLATIVE_LOOKAHEAD = rf"(?=.* {_SUPERLATIVE} )"

COUNT = any_of([r"[1-9]\d{0,8}"], NUMBER_WORDS)
WHOLE_NUMBER = r"\d{1,18}"
CODE = r"[a-z]+\d[a-z\d]*"


def _list_pattern(item: str) -> str:
    return rf"{item}(?: (?:and |or |nor )?(?:the )?{item}(?= ))*+"


# Patterns for the parts of a question, extracted in this order. Each match is replaced with a "|" placeholder.
PART_PATTERNS = {
    "bounds": rf"{_MEASURE}{_OPTIONAL_COPULA} (?:{any_of(*COMPARISONS.values())}|between {NUMBER} and) {NUMBER}"
    r"(?: (?:u#\d+|degrees|percent))?",
    "periods": rf"(?:from|between) {DATE} (?:through|to|until|and) {DATE}|(?:last|past|this) week|(?:last|this) month"
    rf"|(?:(?:since|after|before|until|through) )?(?:{DATE}|today|yesterday)|from {DATE}",
    "shapes": f"(?:which )?{any_of(*SHAPES.values())}",
    "ranked": rf"(?:top|bottom) (?:{COUNT} )?{_GROUPABLE}|(?:(?:which|what|the|{COUNT}) ){{1,3}}{_GROUPABLE}{_SUPERLATIVE_LOOKAHEAD}"
    rf"|which(?= v#){_SUPERLATIVE_LOOKAHEAD}",
    "groups": rf"(?:per|by|each|every|across)(?: the| all)? {_GROUPABLE}(?: and {_GROUPABLE}(?! v#))?"
    "|hourly|daily|weekly|monthly",
    "trends": "trends?|over time",
    "choices": rf"(?:(?:all )?{_DIMENSION}{_OPTIONAL_COPULA} (?={_NEGATION} ))?"
    rf"(?:{_NEGATION} (?:(?:for|from|in|of|on|the) ){{0,2}})?"
    rf"(?:n#\d+{_OPTIONAL_COPULA} {_list_pattern(WHOLE_NUMBER)}|d#\d+{_OPTIONAL_COPULA} {_list_pattern(CODE)}"
    rf"|(?:{_DIMENSION}{_OPTIONAL_COPULA} )?{_list_pattern(_VALUE)}(?: {_DIMENSION}(?! [a-z]*\d| v#))?)",
    "redundant": rf"all {_DIMENSION}|(?<=m#\d{{1,6}} )c#\d+"
    rf"|{_MEASURE}(?= (?:the )?{_SUPERLATIVE} (?:{_AGGREGATE} )?{_ANY_MEASURE})",
    "superlatives": _SUPERLATIVE,
    "counting": rf"(?:how many|number of|count(?: of| the)?)(?= (?:\| )*+{_ANY_MEASURE})",
    "measures": rf"(?:{_AGGREGATE}(?: (?:of|the|\|)(?= ))*+ )?{_ANY_MEASURE}",
    "aggregates": _AGGREGATE,
    "times": r"t#\d+",
    "unknown_groups": rf"(?:per|by)(?: (?!{any_of(STOP_WORDS)} )\p{{L}}+(?= ))++",
    "filler": any_of(STOP_WORDS),
}
