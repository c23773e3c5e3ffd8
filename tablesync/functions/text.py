"""Text helpers: white-space trimming, code normalisation, personal-data patterns.

Patterns are Java regular expressions evaluated inside Spark (``rlike``,
``regexp_replace``, ``regexp_count``), so they run in generated code without
Python.

An e-mail address is a maximal run of ASCII letters, digits and ``. _ % + -``,
then ``@``, then the maximal run of ASCII letters, digits, ``.`` and ``-``
without its trailing dots, which must contain a dot.

A phone number is found in a maximal run of digits, spaces and ``- ( ) +``:
leading characters other than digits, ``+`` and ``(`` and trailing non-digits
are stripped, and the rest is a phone if it holds 9 to 15 digits.  E-mail
addresses are replaced before phones are looked for, so a phone never
overlaps an address.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space around codes: space, tab, LF, CR, form feed, vertical tab.
WS = "[ \\t\\n\\r\\f\\x0B]"

# A match can only start where a run of local-part characters starts, or right
# where the previous match ended; saying so keeps the search linear on long runs.
EMAIL_PATTERN = ("(?:(?<![A-Za-z0-9._%+\\-])|\\G)"
                 "[A-Za-z0-9._%+\\-]+@[A-Za-z0-9.\\-]*\\.[A-Za-z0-9.\\-]*[A-Za-z0-9\\-]")

_RUN = "[0-9 ()+\\-]"
_NON_DIGIT_RUN = "[ ()+\\-]"
PHONE_PATTERN = (
    f"(?<!{_RUN})([ )\\-]*)"
    f"((?:[+(]{_NON_DIGIT_RUN}*)?(?:[0-9]{_NON_DIGIT_RUN}*){{8,14}}[0-9])"
    f"(?={_NON_DIGIT_RUN}*(?!{_RUN}))"
)

EMAIL_PLACEHOLDER = "[email]"
PHONE_PLACEHOLDER = "[phone]"


def trim_ws(col: Column) -> Column:
    return F.regexp_replace(col, f"^{WS}+|{WS}+$", "")


def canonical_code(col: Column) -> Column:
    """Code value with surrounding white space removed, lower-cased."""
    return F.lower(trim_ws(col))


def _may_hold_email(text: Column) -> Column:
    return F.instr(text, "@") > 0


def _may_hold_phone(text: Column) -> Column:
    # A phone needs nine digits; text with fewer digits is skipped cheaply.
    return F.length(text) - F.length(F.translate(text, "0123456789", "")) >= 9


def without_emails(text: Column) -> Column:
    return F.when(_may_hold_email(text), F.regexp_replace(text, EMAIL_PATTERN,
                                                           EMAIL_PLACEHOLDER)).otherwise(text)


def redact(text: Column) -> Column:
    """Replace e-mail addresses, then phone numbers, with placeholders."""
    t = without_emails(text)
    return F.when(_may_hold_phone(t), F.regexp_replace(t, PHONE_PATTERN, "$1" + PHONE_PLACEHOLDER)
                  ).otherwise(t)


def email_count(text: Column) -> Column:
    return F.coalesce(F.when(_may_hold_email(text), F.regexp_count(text, F.lit(EMAIL_PATTERN))),
                      F.lit(0))


def phone_count(text: Column) -> Column:
    """Phone numbers in the text after e-mail addresses are taken out."""
    t = without_emails(text)
    return F.coalesce(F.when(_may_hold_phone(t), F.regexp_count(t, F.lit(PHONE_PATTERN))),
                      F.lit(0))


def contains_phone(text: Column) -> Column:
    """True when the text (after e-mail addresses are taken out) holds a phone number."""
    t = without_emails(text)
    return F.coalesce(F.when(_may_hold_phone(t), t.rlike(PHONE_PATTERN)), F.lit(False))


def contains_email(text: Column) -> Column:
    return F.coalesce(F.when(_may_hold_email(text), text.rlike(EMAIL_PATTERN)), F.lit(False))


def redaction_columns(df, text: str, out: str, count: str):
    """Add ``out`` (the redacted text) and ``count`` (e-mails plus phones replaced).

    The e-mail-free text is computed once as its own column, so the e-mail
    pattern runs once per value however many results use it.
    """
    c = F.col(text)
    staged = df.withColumn("_no_email", without_emails(c)).withColumn(
        "_emails", email_count(c))
    t = F.col("_no_email")
    phones = F.coalesce(F.when(_may_hold_phone(t), F.regexp_count(t, F.lit(PHONE_PATTERN))),
                        F.lit(0))
    redacted = F.when(_may_hold_phone(t), F.regexp_replace(t, PHONE_PATTERN,
                                                           "$1" + PHONE_PLACEHOLDER)).otherwise(t)
    return (staged.withColumn(out, redacted)
            .withColumn(count, F.when(c.isNull(), F.lit(0))
                        .otherwise(F.col("_emails") + phones).cast("int"))
            .drop("_no_email", "_emails"))
