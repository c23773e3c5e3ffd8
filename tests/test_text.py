"""Free-text redaction against a direct Python reading of the rules."""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from tablesync.operators.privacy import has_email, has_phone, redacted_notes

LOCAL = set(string.ascii_letters + string.digits + "._%+-")
DOMAIN = set(string.ascii_letters + string.digits + ".-")
RUN = set(string.digits + " ()+-")


def _emails(text):
    spans, i, n = [], 0, len(text)
    while i < n:
        if text[i] not in LOCAL:
            i += 1
            continue
        j = i
        while j < n and text[j] in LOCAL:
            j += 1
        if j < n and text[j] == "@":
            d = j + 1
            while d < n and text[d] in DOMAIN:
                d += 1
            e = d
            while e > j + 1 and text[e - 1] == ".":
                e -= 1
            if "." in text[j + 1:e]:
                spans.append((i, e))
                i = e
                continue
        i = j
    return spans


def _replace(text, spans, placeholder):
    out, last = [], 0
    for a, b in spans:
        out += [text[last:a], placeholder]
        last = b
    return "".join(out) + text[last:]


def _phones(text):
    spans, i, n = [], 0, len(text)
    while i < n:
        if text[i] not in RUN:
            i += 1
            continue
        j = i
        while j < n and text[j] in RUN:
            j += 1
        a = i
        while a < j and text[a] not in set(string.digits + "+("):
            a += 1
        b = j
        while b > a and not text[b - 1].isdigit():
            b -= 1
        if 9 <= sum(ch.isdigit() for ch in text[a:b]) <= 15:
            spans.append((a, b))
        i = j
    return spans


def redact_py(text):
    if text is None:
        return None, 0
    e = _emails(text)
    t = _replace(text, e, "[email]")
    p = _phones(t)
    return _replace(t, p, "[phone]"), len(e) + len(p)


def _made_up_notes(seed=7, n=3000):
    # Made-up note texts mixing phone-like and mail-like fragments for the test.
    rnd = random.Random(seed)
    pieces = ["+999 7123 45678", "(0712) 345-678", "00999-712-345-678", "07123456789",
              "12345678", "1234567890123456", "a.b@mail.test", "x@y", "john..doe@x.co.",
              "@", ".", " ", "-", "(", ")", "+", "\n", "\r\n", "é", "°", "tel:", "call ",
              "mail_me%x+y@sub.dom-ain.org..", "1", "22", "a@b@c.com", "—", "ab", "1-2-3",
              "+(44)", "))  0712 345 6789 --", "99 99 99 99 9", "x@y.z"]
    out = [None, "", "plain text"]
    for _ in range(n):
        out.append("".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 12))))
    return out


def test_redaction_matches_rules(spark):
    notes = _made_up_notes()
    df = spark.createDataFrame(list(enumerate(notes)), "id int, notes string")
    got = {r.id: (r.notes_redacted, r.redactions) for r in redacted_notes(df).collect()}
    for i, t in enumerate(notes):
        assert got[i] == redact_py(t), (t, got[i], redact_py(t))


def test_pii_flags_match_rules(spark):
    notes = _made_up_notes(seed=11, n=500)
    df = spark.createDataFrame(list(enumerate(notes)), "id int, v string")
    got = {r.id: (r.p, r.e) for r in df.select(
        "id", has_phone(F.col("v")).alias("p"), has_email(F.col("v")).alias("e")).collect()}
    for i, t in enumerate(notes):
        if t is None:
            assert got[i] == (False, False)
            continue
        e = _emails(t)
        p = _phones(_replace(t, e, "[email]"))
        assert got[i] == (bool(p), bool(e)), t


def test_long_junk_token_is_handled_in_linear_time(spark):
    import time
    # Made-up note: a 60,000-character token with no '@' and an address after it.
    note = "x" * 60000 + " write to a.b@mail.test or +999 7123 45678."
    df = spark.createDataFrame([(1, note)], "id int, notes string").cache()
    df.count()
    start = time.time()
    row = redacted_notes(df).first()
    assert row.notes_redacted.endswith(" write to [email] or [phone].")
    assert row.redactions == 2
    assert time.time() - start < 15
