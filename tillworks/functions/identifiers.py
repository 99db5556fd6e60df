"""Parse and standardize personal identifiers. All functions return null for null input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, null_if_empty

# Patterns for a ten-digit 3-3-4 phone number, name separators, and characters stripped from street addresses.
PHONE_GROUPS = "[0-9]{3}[-.)][0-9]{3}[-.][0-9]{4}"
NOT_A_LETTER = "[^a-z]"
NOT_ALPHANUMERIC = "[^a-z0-9]"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_fields(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Extract top-level JSON fields into a struct of strings in one parse; null if the input is not a JSON object.

    Spark's parser ignores trailing content after a value. To detect it, the input is parsed as the first element of
    a two-element array, which requires a single, complete value. The second element is a sentinel containing the
    input's hash, so the input cannot spoof it.
    """
    schema = (
        "array<struct<" + ", ".join(f"{name}: string" for name in field_names) + ">>"
    )
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f',{{"{field_names[0]}":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(elements: Column) -> Column:
        return F.when(
            (F.size(elements) == 2) & (F.get(elements, 1)[field_names[0]] == sentinel),
            elements[0],
        )

    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def fold(text: ColumnOrName) -> Column:
    """Lowercase and trim a string."""
    return F.trim(F.lower(text))


def hash_email(email: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the trimmed email. Case is preserved, and blank emails are also hashed."""
    return F.sha2(F.trim(email), 256)


def clean_email(email: ColumnOrName) -> Column:
    """Trim an email. Blank emails become null because they are not usable identifiers."""
    return null_if_empty(F.trim(email))


def standard_first_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name, then keep its leading a-z characters: 'Mary-Ann' becomes 'mary'."""
    return F.regexp_extract(fold(name), "^[a-z]*", 0)


def standard_last_name(name: ColumnOrName) -> Column:
    """Return the second (or only) token of the lowercased, trimmed name.

    Every character outside a-z is a separator, so "O'Neil" becomes "neil" and "St. Clair" an empty string.
    """
    return F.regexp_extract(fold(name), f"^(?:[a-z]*+{NOT_A_LETTER})?([a-z]*)", 1)


def alphanumeric(text: ColumnOrName) -> Column:
    """Lowercase a string and keep only a-z and 0-9. Used to standardize street addresses."""
    return F.regexp_replace(F.lower(text), NOT_ALPHANUMERIC, "")


def standard_zip(code: ColumnOrName) -> Column:
    """Return the five-character ZIP code without its extension."""
    return F.substring(fold(code), 1, 5)


def standard_phone(phone: ColumnOrName) -> Column:
    """Extract the digits of the first 3-3-4 match, dropping prefixes and extensions. Fall back to all digits."""
    return F.regexp_replace(
        F.coalesce(F.regexp_substr(phone, F.lit(PHONE_GROUPS)), phone), "[^0-9]", ""
    )


def clean_phone(phone: ColumnOrName) -> Column:
    """Return the standardized phone number, or null if it has no digits."""
    return null_if_empty(standard_phone(phone))
