"""Rule-based licence detection by sentence matching (based on German, Manabe and Inoue, ASE 2010).

Each text is split into sentences, which are normalized and mapped to the IDs of known licence sentences. Ordered
rules are then matched against the ID sequence. All operations are row-level, so no shuffle is needed.
"""

from pyspark.sql import DataFrame

from barloom.functions.expressions import any_of, derive, literal, project
from barloom.llm import license_rules as known

_UNKNOWN = "?"
_SENTENCE_BREAK = "|".join(
    (
        r"(?<=[.!?])(?<!\b[vV]\.)\s+",
        r":[ \t\r]*\n",
        # A line without words, such as a bare comment marker.
        r"\n[^\p{L}\p{N}\n]*\n",
        # Notices often start on a new line with no preceding punctuation.
        r"\n(?=[^\p{L}\p{N}\n]*(?:Copyright|SPDX|Licensed|Released|Permission|Redistribution|All rights|This) ?)",
    )
)


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Detect the licences declared in each document.

    Returns ``doc_id``, ``license``, ``licenses``, ``terms``, ``sentence_ids`` and ``evidence``. ``licenses`` lists
    the matches, by SPDX name where available, sorted by rule order and then by name; ``license`` is the first
    match, or null. ``terms`` is the most restrictive category among the matches, or ``none``. ``evidence`` holds
    the normalized licence sentences, and ``sentence_ids`` holds their classifications.

    Null and empty texts have no licence. Texts are scanned in full, each input row produces one output row, and
    other columns are ignored.
    """
    has_keyword = f"exists(array(lower({text_col})), lowered -> {_has_license_keyword('lowered')})"
    normalized = "trim(regexp_replace(lower(raw), '[^\\\\p{L}\\\\p{N}]+', ' '))"
    sentences = (
        f"transform(split({text_col}, {literal(_SENTENCE_BREAK)}), raw -> {normalized})"
    )
    filtered = f"filter({sentences}, sentence -> sentence RLIKE '[^0-9 ]')"
    labelled = f"transform({filtered}, sentence -> named_struct('id', {_classify_sentence('sentence')}, 'words', sentence))"
    scanned = project(
        docs, "doc_id", sentences=f"if({has_keyword}, {labelled}, array())"
    )
    scanned = derive(
        scanned,
        licenses=_match_rules("concat(' ', array_join(sentences.id, ' '), ' ')"),
        recognized=f"filter(sentences, sentence -> sentence.id <> {literal(_UNKNOWN)})",
    )
    return project(
        scanned,
        "doc_id",
        license="get(licenses, 0)",
        licenses="licenses",
        terms=_strictest_terms("licenses"),
        sentence_ids="recognized.id",
        evidence="recognized.words",
    )


def _has_license_keyword(text_expr: str) -> str:
    return any_of(
        f"contains({text_expr}, {literal(keyword)})"
        for keyword in known.LICENSE_KEYWORDS
    )


def _classify_sentence(sentence: str) -> str:
    """Build SQL that maps a sentence to its known sentence ID, or to ``grant:NAME`` for each licence it grants."""

    def matches(pattern: str) -> str:
        return f"{sentence} RLIKE " + literal(rf"\b(?:{pattern})\b")

    known_cases = " ".join(
        f"WHEN {matches(pattern)} THEN {literal(name)}"
        for name, pattern in known.SENTENCE_PATTERNS.items()
    )
    grants = ", ".join(
        f"if({matches(f'(?:{known.GRANT_PATTERN}|or|and) (?:the |an? )?(?:{pattern})')}, {literal(f'grant:{name}')}, NULL)"
        for name, pattern in known.LICENSE_NAME_PATTERNS.items()
    )
    fallback = f"if({matches(known.UNLISTED_GRANT_PATTERN)}, 'grant:unrecognized', {literal(_UNKNOWN)})"
    return f"""CASE
        WHEN NOT {_has_license_keyword(sentence)} THEN {literal(_UNKNOWN)}
        WHEN {matches(known.GRANT_PATTERN)} AND NOT {matches(known.NEGATED_GRANT_PATTERN)}
        THEN coalesce(nullif(concat_ws(' ', {grants}), ''), {fallback})
        {known_cases} ELSE {literal(_UNKNOWN)} END"""


def _match_rules(sentence_ids: str) -> str:
    """Build SQL that applies the rules in order, replacing matched IDs with a marker so later rules skip them."""
    for rule_idx, (name, pattern) in enumerate(known.RULES):
        marker = literal(f"<{rule_idx:03}={name}> ")
        sentence_ids = (
            f"regexp_replace({sentence_ids}, {literal(f'(?<= ){pattern}')}, {marker})"
        )
    markers = f"sort_array(regexp_extract_all({sentence_ids}, '<([^>]+)>'))"
    return f"array_distinct(transform({markers}, marker -> substring_index(marker, '=', -1)))"


def _strictest_terms(licenses: str) -> str:
    cases = " ".join(
        f"WHEN exists({licenses}, name -> name RLIKE {literal(pattern)}) THEN {literal(terms)}"
        for terms, pattern in known.TERMS_PATTERNS.items()
    )
    return f"CASE {cases} ELSE 'none' END"
