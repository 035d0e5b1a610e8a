"""Language identification by cross-parsing (Ziv and Merhav, IEEE Trans. Inf. Theory 1993).

Each text is greedily parsed into the longest phrases found in a language's sample text. The bits per byte needed
to encode references to those phrases estimate the cross entropy, and the language with the lowest is predicted.
"""

import math
from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.expressions import aggregate, derive, literal, is_in, project
from barloom.llm.frames import share, unwrap_columns, wrap_columns
from barloom.llm.suffix_automaton import SuffixAutomaton
from barloom.sources.scratch import materialize

UNDETERMINED = "und"

LanguageModel = Mapping[str, SuffixAutomaton]

_LETTER = r"\p{L}"
# Texts are parsed in parallel lanes of this many bytes. Phrases end at lane boundaries for all languages equally.
_LANE_BYTES = 256
# Bits per phrase in addition to its offset. They encode the phrase length, or the literal value of an unseen byte.
_PHRASE_BITS = 8
_BLANK_NON_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def fit_language_model(
    docs_df: DataFrame,
    label_col: str = "lang",
    sample_rows: int = 256,
    passage_chars: int = 320,
    max_languages: int = 200,
) -> LanguageModel:
    """Fit one suffix automaton per language, using one passage from each of up to ``sample_rows`` distinct texts.

    Rows and passages are sampled by text hash, so the model depends only on the texts and labels. Each language
    takes about 2 MB; exceeding ``max_languages`` raises ``ValueError``. Null labels and passages without letters
    are ignored.
    """
    labelled_df = project(
        docs_df, "text", lang=f"cast({label_col} AS string)", lot="xxhash64(text)"
    ).dropna()
    start_expr = f"1 + cast(pmod(xxhash64(lot), greatest(1, length(text) - {passage_chars - 1})) AS int)"
    passages_df = derive(
        labelled_df,
        passage=f"substring(text, {start_expr}, {passage_chars})",
        seat=f"pmod(lot, {sample_rows})",
    )
    priority_expr = f"if(passage RLIKE {literal(_LETTER)}, lot, NULL)"
    sample_df = aggregate(
        passages_df, ["lang", "seat"], passage=f"min_by(passage, {priority_expr})"
    ).dropna()
    automata_df = sample_df.groupBy("lang").applyInArrow(
        _build_automaton_row, "lang string, length bigint, edges binary"
    )
    automata_df = materialize(automata_df, "languages")
    if automata_df.count() > max_languages:
        raise ValueError(f"{label_col} holds more than {max_languages} languages")
    return {
        lang: SuffixAutomaton(length, np.frombuffer(edges, np.int32).reshape(3, -1))
        for lang, length, edges in automata_df.collect()
    }


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of bits saved relative to the runner-up language (0 to 1).

    Only ``text`` is read, in full, ignoring case, digits and ASCII punctuation. Ties resolve to the first language
    by name and score 0. Texts that are null or have no letters get ``und`` and 0, as do all texts if the model is
    empty. Rows are classified independently, without a shuffle. Existing columns with either name are replaced.
    """
    return unwrap_columns(
        _with_prediction(docs_df, model), lang_pred="guess.lang", score="guess.score"
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.01,
) -> DataFrame:
    """Keep rows, unchanged, that score at least ``min_score`` as one of ``languages`` (default: all in the model)."""
    language_filter = is_in(
        "guess.lang", set(model if languages is None else languages) - {UNDETERMINED}
    )
    return unwrap_columns(
        _with_prediction(docs_df, model).filter(
            f"{language_filter} AND guess.score >= {literal(float(min_score))}"
        )
    )


def _with_prediction(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = share(docs_df, dict(sorted(model.items())))

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict_languages(texts, broadcast_model.value)

    return wrap_columns(docs_df).withColumn("guess", predict("original.text"))


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    code_lengths = _compute_code_lengths(_normalize_texts(texts), model)
    best, runner_up = np.sort(code_lengths, axis=0)[[0, min(1, len(model))]]
    has_letter = (
        pc.match_substring_regex(texts, _LETTER)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    lang_indices = np.where(has_letter, code_lengths.argmin(axis=0), len(model))
    scores = np.where(has_letter, (runner_up - best) / np.maximum(runner_up, 1), 0.0)
    return pa.StructArray.from_arrays(
        [pa.array([*model, UNDETERMINED]).take(lang_indices), scores], ["lang", "score"]
    )


def _compute_code_lengths(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """Return bits per language and text, plus a final no-match baseline row for scoring single-language models."""
    lengths = np.array([len(text) for text in texts], np.int64)
    padding = -lengths % _LANE_BYTES
    padded = b"".join(
        text + bytes(pad_length) for text, pad_length in zip(texts, padding.tolist())
    )
    lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), (lengths + padding) // _LANE_BYTES)
    phrase_costs = [
        _PHRASE_BITS + math.log2(automaton.length + 1) for automaton in model.values()
    ]
    # Samples never contain a zero byte, so each padding byte counts as exactly one phrase.
    phrase_counts = [
        np.bincount(text_indices, automaton.count_phrases(lanes), len(texts)) - padding
        for automaton in model.values()
    ]
    return (
        np.array([*phrase_counts, lengths])
        * np.array([*phrase_costs, max(phrase_costs, default=_PHRASE_BITS)])[:, None]
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    return [
        b" ".join([b"", *text.translate(_BLANK_NON_LETTERS).split(), b""])
        for text in lowercased
    ]


def _build_automaton_row(sample: pa.Table) -> pa.Table:
    passages = _normalize_texts(sample.sort_by("seat")["passage"])
    automaton = SuffixAutomaton.of(
        b"".join(passage.rstrip() for passage in passages) + b" "
    )
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "length": [automaton.length],
            "edges": [automaton.edges.tobytes()],
        }
    )
