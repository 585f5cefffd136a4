"""Normalised keys for matching people, contacts and seat states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_key(email: Column | str) -> Column:
    """E-mail trimmed and lower-cased; NULL when nothing is left."""
    k = F.lower(F.trim(_col(email)))
    return F.when(k != "", k)


def phone_key(phone: Column | str) -> Column:
    """Digits of a phone number; an 11-digit number starting with 8 is read
    with a leading 7 (the domestic and international forms of one number).
    NULL when it has no digits."""
    digits = F.regexp_replace(_col(phone), r"[^0-9]", "")
    normal = F.when(
        (F.length(digits) == 11) & digits.startswith("8"),
        F.concat(F.lit("7"), F.substring(digits, 2, 10)),
    ).otherwise(digits)
    return F.when(digits != "", normal)


def name_key(name: Column | str) -> Column:
    """Name trimmed, inner white space collapsed to one space, lower-cased."""
    collapsed = F.regexp_replace(F.regexp_replace(_col(name), r"^\s+|\s+$", ""), r"\s+", " ")
    return F.lower(collapsed)


def is_blocked(availability: Column | str) -> Column:
    """True when a seat's availability reads 'blocked' in any case or spacing."""
    return F.coalesce(F.lower(F.trim(_col(availability))) == "blocked", F.lit(False))


def char_length_trimmed(s: Column | str) -> Column:
    """Length in characters after trailing spaces are removed, as a
    fixed-length character type counts it."""
    return F.char_length(F.rtrim(_col(s)))
