"""Detect each file's licence from its own notice or the nearest licence file up the directory tree.

Passages containing licensing keywords are matched to templates by cosine similarity of sparse TF-IDF vectors over
unigrams and bigrams. Document frequencies are computed from the templates, so terms that distinguish licences get
the highest weight, and out-of-vocabulary terms, such as a copyright holder's name, get the lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.functions.arrays import let
from tierforge.functions.names import column
from tierforge.functions.text import terms
from tierforge.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tierforge.operators.skew import join_lookup
from tierforge.sources.frames import create_local_dataframe
from tierforge.sources.scratch import stage

UNRECOGNISED = "NOASSERTION"
MAX_TEMPLATE_CHARS = 20_000_000

# Enough for a title, a few copyright holders and the longest template. Later matches still count but rank lower.
OPENING_PARAGRAPHS = 12

_LICENSE_FILE = r"(?i)^((un)?licen[sc]e|copying|copyright)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?$"
_LICENSE_KEYWORDS = r"(?i)licen[sc]|copyright|rights\s+reserved|public\s+domain|released\s+under|creative\s+commons"
_HEADER = r"(?s)\A(?:\s*+(?:/\*.*?\*/|<!--.*?-->|(?:#|//|--|;)[^\n]*+))++"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"\n|[.!?][^\p{L}\p{N}\s]{0,8}\s"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
    file_id: str = "doc_id",
    repo: str = "repo",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``repo``, ``path``, ``license``, ``similarity``, ``inherited`` and ``declared_in`` per file.

    Candidate passages are a file's header comment, every paragraph and sentence with a licensing keyword, and, for
    licence files, the full text and each prefix of the opening paragraphs. Each passage is matched to its nearest
    template. Any licence outranks a bare "all rights reserved", the licence at the start of a licence file outranks
    those of bundled works, and otherwise the one with the most matching text wins. A file with no match inherits from
    the nearest enclosing directory in its repository that has licence files; multiple licences are joined by ``AND``.

    An unmatched licence file, even an empty one, is ``NOASSERTION`` and overrides those in parent directories. Other
    files with null or empty text just inherit. The licence is null if neither declared nor inherited. A null path
    inherits nothing, a null repository is treated like any other, and duplicate rows are preserved.
    """
    path_parts = F.filter(
        F.split(column(path), r"[/\\]"), lambda part: ~part.isin("", ".")
    )
    is_license_file = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE), F.lit(False)
    )
    parsed = files.select(
        column(file_id).alias("doc_id"),
        column(repo).alias("repo"),
        column(path).alias("path"),
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "directory"
        ),
        is_license_file.alias("is_license_file"),
        _extract_license_passages(column(text), is_license_file).alias("passages"),
    )
    parsed = stage(parsed.withColumn("wording", F.sha2(F.to_json("passages"), 256)))
    declared = join_lookup(
        parsed.drop("passages"),
        stage(_identify_licenses(parsed, templates, min_similarity)),
        ["wording"],
    )
    declared = declared.withColumn(
        "license", F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNISED))
    )

    resolved = join_lookup(
        declared,
        _resolve_directory_licenses(declared),
        ["repo", "directory"],
        nulls_match=True,
    )
    file_license = F.when(
        F.col("license").isNotNull(),
        F.struct("license", "similarity", F.col("path").alias("declared_in")),
    )
    effective_license = F.coalesce(file_license, "grant")
    return resolved.select(
        "doc_id",
        "repo",
        "path",
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        (file_license.isNull() & effective_license.isNotNull()).alias("inherited"),
        effective_license["declared_in"].alias("declared_in"),
    )


def find_nearest_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return the nearest template's ``license`` and ``similarity`` for each ``passage``, identified by a unique ``key``.

    ``evidence`` is the scalar projection of the template vector onto the passage vector. Passages that share no
    terms with any template are omitted.
    """
    counts = (
        passages.select(
            "key", F.explode(_ngram_features(F.col("passage"))).alias("term")
        )
        .groupBy("key", "term")
        .count()
    )
    weighted = counts.join(
        F.broadcast(_build_inverted_index(passages.sparkSession, templates)),
        "term",
        "left",
    )
    weighted = weighted.withColumn(
        "weight", (1 + F.log("count")) * F.coalesce("idf", F.lit(1.0))
    )
    weighted = weighted.withColumn("unit", F.col("weight") / _l2_norm("key"))
    grouped = weighted.select("key", "unit", F.inline("postings")).groupBy(
        "key", "template", "license", "length"
    )
    dot_product = F.sum(F.col("unit") * F.col("weight"))
    scored = grouped.agg(
        F.round(dot_product / F.col("length"), 9).alias("similarity"),
        F.round(dot_product, 9).alias("evidence"),
    )
    best = scored.groupBy("key").agg(
        F.max(F.struct("similarity", "evidence", "license")).alias("best")
    )
    return best.select("key", "best.*")


def _extract_license_passages(text: Column, is_license_file: Column) -> Column:
    """Extract each ``passage`` with a licensing keyword; ``opens`` flags those that start a licence file."""

    def build_prefixes(leading_paragraphs: Column) -> Column:
        return F.transform(
            leading_paragraphs,
            lambda _, i: F.array_join(F.slice(leading_paragraphs, 1, i + 1), "\n\n"),
        )

    def filter_passages(candidates: Column, is_prefix: bool) -> Column:
        matches = F.array_distinct(
            F.filter(candidates, lambda passage: passage.rlike(_LICENSE_KEYWORDS))
        )
        return F.transform(
            matches,
            lambda passage: F.struct(
                passage.alias("passage"), F.lit(is_prefix).alias("opens")
            ),
        )

    paragraphs = F.split(text, _PARAGRAPH_BREAK)
    prefixes = let(
        F.slice(
            paragraphs, 1, F.when(is_license_file, OPENING_PARAGRAPHS).otherwise(0)
        ),
        build_prefixes,
    )
    full_text_and_header = F.array(
        F.when(is_license_file, text), F.regexp_extract(text, _HEADER, 0)
    )
    segments = F.concat(
        full_text_and_header, paragraphs, F.split(text, _SENTENCE_BREAK)
    )
    return F.when(
        text.rlike(_LICENSE_KEYWORDS),
        F.concat(filter_passages(prefixes, True), filter_passages(segments, False)),
    )


def _ngram_features(passage: Column) -> Column:
    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words,
            lambda word, position: F.concat(
                word, F.lit(" "), F.get(words, position + 1)
            ),
        )
        return F.concat(words, F.array_compact(bigrams))

    return let(terms(passage), append_bigrams)


def _l2_norm(partition_col: str) -> Column:
    return F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(partition_col)))


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index mapping each ``term`` to its ``idf`` and its weight in each template containing it."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates are broadcast and may not exceed {MAX_TEMPLATE_CHARS} characters"
        )
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_local_dataframe(
        spark, rows, "template int, license string, text string"
    ).coalesce(1)
    counts = templates_df.select(
        "template", "license", F.explode(_ngram_features(F.col("text"))).alias("term")
    )
    counts = counts.groupBy(counts.columns).count()
    weighted = counts.withColumn(
        "idf", 1 + F.log(len(templates) / F.count("*").over(Window.partitionBy("term")))
    )
    weighted = weighted.withColumn("weight", (1 + F.log("count")) * F.col("idf"))
    weighted = weighted.withColumn("length", _l2_norm("template"))
    posting = F.struct("template", "license", "length", "weight")
    return weighted.groupBy("term", "idf").agg(
        F.collect_list(posting).alias("postings")
    )


def _identify_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Identify the licence for each distinct ``wording`` hash. Passages are deduplicated so each is scored once."""
    passages = files.select("wording", F.inline("passages")).withColumn(
        "key", F.sha2("passage", 256)
    )
    matches = find_nearest_templates(
        passages.select("key", "passage").distinct(), templates
    )
    matches = matches.filter(F.col("similarity") >= min_similarity)
    candidates = join_lookup(
        passages.select("wording", "key", "opens").distinct(), matches, ["key"], "inner"
    )
    sort_key = F.struct(
        (F.col("license") != ALL_RIGHTS_RESERVED).alias("grants"),
        "opens",
        "evidence",
        "similarity",
        "license",
    )
    best = candidates.groupBy("wording").agg(F.max(sort_key).alias("best"))
    return best.select("wording", "best.license", "best.similarity")


def _resolve_directory_licenses(declared: DataFrame) -> DataFrame:
    """Resolve each directory's licence (``grant``) from its nearest ancestor with licence files, including itself."""
    license_info = F.struct(
        F.array_join(F.sort_array(F.collect_set("license")), " AND ").alias("license"),
        F.min("similarity").alias("similarity"),
        F.min("path").alias("declared_in"),
    )
    grouped = declared.filter("is_license_file").groupBy(
        "repo", F.col("directory").alias("ancestor")
    )
    directories = (
        declared.select("repo", "directory").dropna(subset="directory").distinct()
    )
    ancestors = directories.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("directory")))
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.slice("directory", 1, F.col("depth"))
    )
    licensed = join_lookup(
        ancestors,
        grouped.agg(license_info.alias("grant")),
        ["repo", "ancestor"],
        "inner",
        nulls_match=True,
    )
    return licensed.groupBy("repo", "directory").agg(
        F.max_by("grant", "depth").alias("grant")
    )
