"""Text expressions: name and contact splitting, email domains, code labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a run of characters that are not Unicode white space (no-break space included).
WORD = r"(?U)\S+"
# Labelled fields of the non-JSON contact layout: {"mailing_address:<text>", "email:<text>"}.
ADDRESS_LABEL = r'mailing_address:([^"]*)'
EMAIL_LABEL = r'email:([^"]*)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_words(c: Column | str) -> Column:
    """The words of a name, split on any Unicode white space."""
    return F.regexp_extract_all(_col(c), F.lit(WORD), 0)


def first_name(c: Column | str) -> Column:
    """First word of a name; null for a null or blank name."""
    return F.get(name_words(c), 0)


def last_name(c: Column | str) -> Column:
    """Remaining words joined by single spaces; empty text for a one-word name,
    null for a null or blank name."""
    words = name_words(c)
    return F.when(F.size(words) > 0, F.array_join(F.slice(words, 2, F.size(words)), " "))


def _blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)


def contact_field(c: Column | str, field: str) -> Column:
    """One field of a contact text.

    A JSON object gives its (unescaped) field value; the labelled non-JSON
    layout gives the text after ``<field>:`` up to the next double quote.
    Values are trimmed; a missing field, an empty value or a null contact give null.
    """
    c = _col(c)
    label = {"mailing_address": ADDRESS_LABEL, "email": EMAIL_LABEL}[field]
    parsed = F.try_parse_json(c)
    is_object = parsed.isNotNull() & F.ltrim(c).startswith("{")
    from_json = F.try_variant_get(parsed, f"$.{field}", "string")
    from_label = F.when(c.rlike(label), F.regexp_extract(c, label, 1))
    return _blank_to_null(F.when(is_object, from_json).otherwise(from_label))


def email_domain(c: Column | str) -> Column:
    """Lower-cased, trimmed text after the last ``@``; null when there is none."""
    c = _col(c)
    d = F.trim(F.lower(F.substring_index(c, "@", -1)))
    return F.when(F.instr(c, "@") > 0, F.when(d != "", d))


def gender_label(c: Column | str) -> Column:
    """Gender code to text: 1 gives M, 2 gives F, 0 or null give null, other codes their digits."""
    c = _col(c)
    return F.when(c == 1, "M").when(c == 2, "F").when(c == 0, None).otherwise(c.cast("string"))


def prefixed_label(c: Column | str, prefix: str) -> Column:
    """A fixed prefix followed by the value in decimal, without padding."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))
