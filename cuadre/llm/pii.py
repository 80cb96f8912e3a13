"""PII detection and masking using built-in Spark functions, without a shuffle.

Regular expressions find candidate spans, checks such as Luhn and mod-97 validate them, and context words adjust their
scores. Email addresses, IP addresses, card numbers and international phone numbers are reported whenever they pass
validation. Other kinds also need a score of at least `min_score`.

The patterns use limited backtracking and no recursion, and offsets are computed with prefix sums, so runtime stays
roughly linear even for very long texts with many matches.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3
MIN_SCORE = 0.5

# Context words that make a nearby number less likely to be PII.
NEGATIVE_CONTEXT_WORDS = (
    "order|invoice|serial|version|isbn|sku|tracking|pedido|factura|commande|rechnung"
)

_SPANS_TYPE = (
    "array<struct<start: int, kind_order: int, end: int, kind: string, score: double>>"
)
_TEXT_BLOCK_SIZE = 1024


class Recognizer(NamedTuple):
    """Detection rules for one kind of PII. `clue` is a cheap prefilter regex that any text with such PII matches."""

    kind: str
    clue: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context_words: str
    always_reported: bool


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(match)), ""), weight_digit),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.when(
        F.length(_extract_digits(match)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _passes_mod_97(match: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return (
            remainder * F.when(char <= "9", 10).otherwise(100)
            + F.conv(char, 36, 10).cast("int")
        ) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


RECOGNIZERS = (
    Recognizer(
        kind="email",
        clue="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=lambda match: F.lit(True),
        score=0.7,
        context_words="e-?mail|contact|correo|courriel|kontakt",
        always_reported=True,
    ),
    Recognizer(
        kind="ip",
        clue=r"[0-9]\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=_has_valid_octets,
        score=0.6,
        context_words="ip|host|address|server|login|servidor|adresse",
        always_reported=True,
    ),
    Recognizer(
        kind="card",
        clue="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9]){13,}+",
        confirm=_passes_luhn,
        score=0.7,
        context_words="card|credit|debit|visa|mastercard|amex|tarjeta|carte|kreditkarte",
        always_reported=True,
    ),
    Recognizer(
        kind="phone",
        clue=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=lambda match: F.length(_extract_digits(match)).between(10, 15),
        score=0.6,
        context_words="phone|tel|call|mobile|fax|teléfono|celular|téléphone|telefon",
        always_reported=True,
    ),
    Recognizer(
        kind="iban",
        clue="[A-Z][0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        confirm=_passes_mod_97,
        score=0.8,
        context_words="iban|account|bank|transfer|cuenta|compte|konto",
        always_reported=False,
    ),
    Recognizer(
        kind="ssn",
        clue="[0-9]-[0-9]",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        confirm=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        score=0.4,
        context_words="ssn|social security|seguro social",
        always_reported=False,
    ),
    Recognizer(
        kind="local_phone",
        clue="[0-9]{4}",
        pattern=r"(?<![+0-9][ ().-]{0,2})(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        confirm=lambda match: ~_extract_digits(match).rlike(r"^([0-9])\1*$"),
        score=0.4,
        context_words="phone|tel|call|mobile|fax|teléfono|celular|téléphone|telefon",
        always_reported=False,
    ),
)


def find_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, an array of (`kind`, `start`, `end`, `score`) structs.

    Offsets are zero-based and count code points; `end` is exclusive. Spans are sorted by start, then by `RECOGNIZERS`
    order. Spans of the same kind are leftmost, non-overlapping matches, and substrings of a match that fails validation
    are not retried. Rows are processed independently, even with null or duplicate ids; null or empty text has no spans.
    """

    def to_output_span(span: Column) -> Column:
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        )

    return documents.select(
        "doc_id",
        F.transform(_find_spans(F.col("text"), min_score), to_output_span).alias(
            "spans"
        ),
    )


def mask_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `<EMAIL>`, keeping all rows and columns.

    Overlapping spans are merged under the first span's tag. Texts without spans, including nulls, are unchanged.
    """
    text = F.col("text")
    masked = _let(
        _find_spans(text, min_score),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
            text
        ),
    )
    return documents.withColumn("text", masked)


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_TYPE)


def _find_spans(text: Column, min_score: float) -> Column:
    spans = F.concat(
        *(
            _find_recognizer_spans(text, recognizer, min_score)
            for recognizer in RECOGNIZERS
        )
    )
    return F.when(text.rlike("[0-9@]"), F.sort_array(spans)).otherwise(_empty_spans())


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, min_score: float
) -> Column:
    """Find one recognizer's spans. Offsets are prefix sums of the lengths of the matches and the gaps around them."""

    def locate_spans(segments: Column) -> Column:
        matches = segments["matches"]
        gaps = segments["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            span = F.struct(
                (end - F.length(matches[index])).alias("start"),
                F.lit(RECOGNIZERS.index(recognizer)).alias("kind_order"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )
            return F.when(recognizer.confirm(matches[index]), span)

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        spans = F.transform(_prefix_scan(offset_deltas, lambda a, b: a + b), build_span)
        return F.filter(
            spans,
            lambda span: span["score"]
            >= (0 if recognizer.always_reported else min_score),
        )

    matches_and_gaps = F.struct(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0).alias("matches"),
        F.split(text, recognizer.pattern).alias("gaps"),
    )
    return F.when(
        text.rlike(recognizer.clue), _let(matches_and_gaps, locate_spans)
    ).otherwise(_empty_spans())


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(
        " ", F.right(before, context_size), F.left(after, context_size)
    )
    boost, penalty = (
        context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")
        for words in (recognizer.context_words, NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(
        F.least(F.lit(1.0), recognizer.score + CONTEXT_WEIGHT * (boost - penalty)), 2
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1), array, scan_step
        )

    return _let(values.cast("array<int>"), scan)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags. The text is split into blocks because Spark scans from the start for each substring."""

    def build_masked_text(bindings: Column) -> Column:
        blocks = bindings["blocks"]
        masked_until = bindings["masked_until"]

        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                (position / _TEXT_BLOCK_SIZE).cast("int") for position in (start, end)
            )
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return block_text.substr(start % _TEXT_BLOCK_SIZE + 1, end - start)

        def build_segment(span: Column, index: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            previous_end = masked_until[index]
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), tag),
            )

        tail = slice_text(F.element_at(masked_until, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_TEXT_BLOCK_SIZE}}}+"), 0)
    masked_until = F.array_prepend(
        _prefix_scan(spans["end"], lambda a, b: F.greatest(a, b)), 0
    )
    return _let(
        F.struct(blocks.alias("blocks"), masked_until.alias("masked_until")),
        build_masked_text,
    )
