"""Detect and redact secrets: known patterns, and hard-to-guess values in credential contexts.

Three base regex rules match assignments, access keys and long hex strings. Other values that appear in a
credential context are scored with `estimate_guess_cost`. Common words and placeholders have a low guess cost
and are ignored; values with a high guess cost are reported as secrets.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from spanlake.llm.columns import select_id_and_text, sanitize_text
from spanlake.llm.guess_cost import (
    MAX_WORD_LENGTH,
    estimate_guess_cost,
    build_word_costs,
)
from spanlake.llm.word_counts import count_words
from spanlake.schemas import DOUBLE, LONG, STRING, struct_schema
from spanlake.sources.scratch import Scratch

# Regex rules keyed by span kind. The capture group holds the secret.
BASE_RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
PASSWORD_KIND = "password"
REDACTED = "<SECRET>"
_MIN_SECRET_LENGTH = 6

# Credential names in English, German, French and Spanish, and the contexts in which a value follows one.
_CREDENTIAL_NAME_PATTERN = (
    "pass(?:word|wd|phrase|code|wort)?|pwd?|secret|token|credentials?|(?:api|access|private|secret|auth)[_ -]?key"
    "|kennwort|mot de passe|contraseña|clave"
)
_CREDENTIAL_VALUE_PATTERN = (
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`|["'`]?([^\s"'`]*[^\s"'`.,;:)\]}]))"""
)
_CONTEXT_PATTERNS = (
    rf"""(?i:{_CREDENTIAL_NAME_PATTERN})["']?(?:[ \t]*(?::=|=>|[:=])| (?:is|was|ist|lautet|est|es)[: ])[ \t]*{_CREDENTIAL_VALUE_PATTERN}""",
    rf"--(?i:{_CREDENTIAL_NAME_PATTERN}) +{_CREDENTIAL_VALUE_PATTERN}",
    r"(?:Bearer|Authorization: Basic) +([A-Za-z0-9+/_.=~-]*[A-Za-z0-9=])",
    r"://[^\s:/@]*:([^\s/@]+)@",
)
# Values that only reference a secret: variables, template placeholders, function calls and subscripts.
_REFERENCE_PATTERN = re.compile(
    r"\$[A-Z_]+$|[$%]?[{(<\[]+ ?[\w .-]+ ?[})>\]]*s?$|[A-Za-z_]+(\.[A-Za-z_]+)*[(\[]$"
)

_SPAN_SCHEMA = struct_schema(kind=STRING, start=LONG, end=LONG, guess_cost=DOUBLE)


def find_common_words(docs: DataFrame, min_share: float = 2e-6) -> list[str]:
    """Build an attack dictionary of lowercase words with relative frequency >= `min_share`, most frequent first.

    The result contains at most `1 / min_share` words.
    """
    word_counts = count_words(docs).where(
        F.col("word").rlike(rf"\A\p{{Ll}}{{2,{MAX_WORD_LENGTH}}}\z")
    )
    with Scratch(docs.sparkSession) as scratch:
        counts, totals = scratch.keep_measured(
            word_counts, count=F.zeroifnull(F.sum("count"))
        )
        common_words = counts.where(
            F.col("count") >= min_share * totals["count"]
        ).toArrow()
    return common_words.sort_by([("count", "descending"), ("word", "ascending")])[
        "word"
    ].to_pylist()


def find_secrets(
    docs: DataFrame,
    dictionary: Sequence[str] = (),
    min_cost: float = 8.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Return `doc_id` and the secret `spans` for each row, sorted by start and then by kind in the order below.

    Each span has a `kind`, a `start` and an exclusive `end` in code points. The kinds `assign` (a value of at least
    6 characters), `access` and `hex` come from the base rules and may overlap. The kind `password` is a value in
    a credential context that those spans do not fully cover, and whose `guess_cost` under the ranked `dictionary`
    is at least `min_cost`. Texts without secrets get an empty array.

    If `whole_matches` is set, an `assign` span covers the full match, from the credential name to the end of the value.
    """
    spans = _apply_scan_udf(
        docs.sparkSession,
        dictionary,
        min_cost,
        ArrayType(_SPAN_SCHEMA),
        lambda _, matches: matches,
        whole_matches,
    )
    return select_id_and_text(docs).select(
        "doc_id", F.coalesce(spans, F.array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, dictionary: Sequence[str] = (), min_cost: float = 8.0
) -> DataFrame:
    """Replace the spans detected by `find_secrets` with `<SECRET>`, preserving all rows and columns of `docs`.

    Texts without secrets, including nulls, are unchanged. `n_chars` is recomputed for redacted rows.
    """
    redacted = _apply_scan_udf(
        docs.sparkSession, dictionary, min_cost, STRING, _redact_spans
    )
    updated_row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    rows = docs.select(F.struct("*").alias("row"), redacted.alias("redacted"))
    return rows.select(
        F.when(F.isnull("redacted"), F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def _apply_scan_udf(
    spark: SparkSession,
    dictionary: Sequence[str],
    min_cost: float,
    result_type: DataType,
    result_fn: Callable,
    whole_matches: bool = False,
) -> Column:
    """Scan each text and return `result_fn(text, spans)`, or null if it contains no secrets."""
    broadcast_costs = spark.sparkContext.broadcast(build_word_costs(dictionary))

    @F.arrow_udf(result_type)
    def scan(texts: pa.Array) -> pa.Array:
        # Prefilter with a single Arrow regex pass so that very few texts need to be scanned in Python.
        is_candidate = pc.match_substring_regex(
            texts, "|".join([*BASE_RULES.values(), *_CONTEXT_PATTERNS])
        )
        results, cache = [None] * len(texts), {}
        for i in pc.indices_nonzero(is_candidate).to_pylist():
            if spans := find_secret_spans(
                text := texts[i].as_py(),
                broadcast_costs.value,
                min_cost,
                whole_matches,
                cache,
            ):
                results[i] = result_fn(text, spans)
        return pa.array(results, to_arrow_type(result_type))

    return scan(sanitize_text())


def _redact_spans(text: str, spans: list[tuple]) -> str:
    segments, last_end = [], 0
    for _, start, end, _ in spans:
        if start > last_end or not segments:
            segments.append(text[last_end:start])
        last_end = max(last_end, end)
    return REDACTED.join([*segments, text[last_end:]])


def find_secret_spans(
    text: str,
    word_costs: dict[str, float],
    min_cost: float,
    whole_matches: bool = False,
    known: dict | None = None,
) -> list[tuple[str, int, int, float | None]]:
    """Return the secret spans in a text. `known` is a cost cache reusable across texts; see `estimate_guess_cost`."""
    spans, covered = [], bytearray(len(text))
    for kind, pattern in BASE_RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            if end - start >= _MIN_SECRET_LENGTH:
                spans.append(
                    (kind, match.start() if whole_matches else start, end, None)
                )
                covered[start:end] = b"\1" * (end - start)
    for start, end in sorted(set(_find_credential_values(text))):
        if (
            0 in covered[start:end]
            and (cost := estimate_guess_cost(text[start:end], word_costs, known))
            >= min_cost
        ):
            spans.append((PASSWORD_KIND, start, end, cost))
    return sorted(spans, key=lambda span: span[1])


def _find_credential_values(text: str) -> Iterator[tuple[int, int]]:
    for pattern in _CONTEXT_PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            if not _REFERENCE_PATTERN.match(match[match.lastindex]):
                yield match.span(match.lastindex)
