"""Parsing, validating and formatting request vectors carried as CSV text.

A request vector travels as one line of comma-separated numbers. Tokens are trimmed;
a decimal number (sign, digits, point, exponent) is a value, ``nan`` in any case is a
missing value, and anything else - including an empty token - makes the line invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a leading point),
# optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

NULL_DATA = "null_data"
EMPTY_DATA = "empty_data"
BAD_TOKEN = "bad_token"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _trimmed(text: Column) -> Column:
    """Without white space of any kind at either end."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def tokens(data: Column | str) -> Column:
    """Trimmed comma-separated tokens of the text (NULL for NULL text)."""
    return F.transform(F.split(_c(data), ",", -1), _trimmed)


def plain_values(data: Column | str) -> Column:
    """array<double> of a text that holds nothing but digits, points, signs, exponents, ``nan`` and commas:
    the numbers, NaN for ``nan``, NULL for any other token. NULL for all other texts.

    Of these characters, a cast reads exactly the tokens that ``NUMBER_PATTERN`` allows, so vectors as
    scorers write them need no pattern match for each token.
    """
    text = _c(data)
    return F.when(~text.rlike("[^0-9eE.,+na-]"), F.split(text, ",", -1).try_cast("array<double>"))


def _is_nan_token(t: Column) -> Column:
    return F.lower(t) == F.lit("nan")


def _is_number_token(t: Column) -> Column:
    return t.rlike(NUMBER_PATTERN)


def parse_values(data: Column | str) -> Column:
    """array<double>: the number, NaN for ``nan``, NULL for any other token."""
    return F.transform(
        tokens(data),
        lambda t: F.when(_is_nan_token(t), F.lit(float("nan")))
        .when(_is_number_token(t), t.try_cast("double")),
    )


def parse_tokens(toks: Column | str) -> Column:
    """array<double> from trimmed tokens: the numbers in order, NULL where not a number."""
    return F.transform(_c(toks), lambda t: F.when(_is_number_token(t), t.try_cast("double")))


def parse_vector(data: Column | str) -> Column:
    """array<double> of a valid line: the numbers in order, NULL where the token is ``nan``."""
    return parse_tokens(tokens(data))


def reason_from_tokens(data: Column | str, toks: Column | str) -> Column:
    """Rejection reason from the text and its trimmed tokens (see ``rejection_reason``)."""
    d = _c(data)
    all_ok = F.forall(_c(toks), lambda t: _is_number_token(t) | _is_nan_token(t))
    return (
        F.when(d.isNull(), F.lit(NULL_DATA))
        .when(_trimmed(d) == F.lit(""), F.lit(EMPTY_DATA))
        .when(~all_ok, F.lit(BAD_TOKEN))
    )


def rejection_reason(data: Column | str) -> Column:
    """Why a line is rejected: ``null_data``, ``empty_data``, ``bad_token``; NULL if valid."""
    return reason_from_tokens(data, tokens(data))


def token_count(data: Column | str) -> Column:
    return F.size(tokens(data))


def format_csv(values: Column | str) -> Column:
    """Comma-joined values with NULL written as ``nan``, so later positions never shift."""
    return F.array_join(F.transform(_c(values), lambda v: v.cast("string")), ",", "nan")


def format_json(values: Column | str) -> Column:
    """JSON request body ``{"features": [...]}`` with NULL as ``null``."""
    return F.to_json(F.struct(_c(values).alias("features")), {"ignoreNullFields": "false"})


def payload_text(capture_data: Column | str) -> Column:
    """Input text of a capture line."""
    return _c(capture_data).getField("endpoint_input").getField("data")


def parse_number(text: Column) -> Column:
    """The number that the text is, white space around it aside; NULL for any other text."""
    token = _trimmed(text)
    return F.when(_is_number_token(token), token.try_cast("double"))


def output_probability(capture_data: Column | str) -> Column:
    """The probability a scorer returned, read from the capture line (NULL if not a number)."""
    return parse_number(_c(capture_data).getField("endpoint_output").getField("data"))
