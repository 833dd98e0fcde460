"""Personal data and secrets replaced by keyed surrogates of the same kind.

The same value gets the same surrogate everywhere, so references between
documents survive, and nobody without the key can tell which value it stood
for.  Numbers and secrets are permuted among the valid values of their format,
names and both parts of mail addresses among all of a similar length, which
keeps them distinct by construction.  The key is a secret of whoever runs the
job: with it surrogates can be turned back.
"""

from __future__ import annotations

import hashlib
import ipaddress
import os
import re
import secrets
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources.tables import read_table

# Forms of address before a name, by the gender they tell ("n": none).
TITLES = {"Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f",
          "Madame": "f", "Señora": "f", "Господин": "m", "Госпожа": "f", "Dr": "n", "Prof": "n"}

# Words before a name without a form of address.
CUES = ["name is", "name:", "signed by", "signed:", "written by", "author:", "patient:", "sincerely,", "regards,",
        "name ist", "ich heiße", "freundlichen grüßen", "je m'appelle", "mon nom est", "nom :", "cordialement,",
        "me llamo", "nombre es", "nombre:", "atentamente,", "меня зовут", "имя:", "с уважением,"]

_CAPITAL = r"[^\W\d_a-zß-öø-ÿа-я]"
_NAME = rf"{_CAPITAL}[^\W\d_]+"
_FULL_NAME = rf"(?:{_CAPITAL}\. ?){{0,3}}{_NAME}(?:[ -](?:{_CAPITAL}\. )?{_NAME}){{0,2}}"
_TITLE = rf"(?:{'|'.join(TITLES)})\b\.? "
ENTITIES = re.compile("|".join([
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})",
    r"(?P<secret>\bAKIA[0-9A-Z]{16}\b|(?i:\b(?:password|passwd|token|secret|api_?key)\b\"?\s?[=:]\s?[\"']?)(?P<value>[^\s\"',;]{8,}))",
    r"(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)",
    r"(?P<ip6>(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:]))",
    r"(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))",
    r"(?P<card>(?<!\d)(?:[2-6]\d{3}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5}|[3-6]\d{11,18})(?!\d))",
    r"(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
    r"|(?<![\w+/.,-])(?=(?:[ /-]?\d){9,12}(?!\d))0\d{1,4}[ /-]\d{3,8}(?:[ -]\d{1,5})?(?!\d))",
    r"(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))",
    rf"(?P<person>\b(?:{_TITLE})+{_FULL_NAME})",
    rf"(?i:\b(?:{'|'.join(CUES)}))\s+(?P<name>(?!{_TITLE}){_FULL_NAME})"]))
_TITLES = re.compile(f"(?:{_TITLE})+")
_NAME_WORD = re.compile(rf"\b{_NAME}\b")
_LAST_GROUP = re.compile(r"[ -]\d{1,3}(?!\d)")
_DIGIT_OR_AT = re.compile("[0-9@]")
_MAIL_CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789.-_+"
_HINTS = [*TITLES, "AKIA", "=", ":"]
_CUE_HINTS = [cue for cue in CUES if ":" not in cue]

_SYLLABLES = {"latin": [c + v for c in "bdfghjklmnprstvz" for v in "aeio"],
              "cyrillic": [c + v for c in "бвгджзклмнпрстфх" for v in "аеио"]}
_LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзийклмнопрстуфхцчшщъыьэюяё"}
_ENDINGS = {("latin", "m"): "n", ("latin", "f"): "na", ("latin", "n"): "l",
            ("cyrillic", "m"): "н", ("cyrillic", "f"): "на", ("cyrillic", "n"): "ль"}


@lru_cache(maxsize=4096)
def _alike(c: str) -> str:
    """The characters that may stand for ``c``: of its Unicode category in its block of 128, itself if no letter or digit."""
    if not c.isalnum():
        return c
    first = ord(c) & ~127
    return "".join(x for x in map(chr, range(first, first + 128)) if x.isalnum() and unicodedata.category(x) == unicodedata.category(c))


def _number_of(digits: list[int], bases: list[int]) -> int:
    number = 0
    for digit, base in zip(digits, bases):
        number = number * base + digit
    return number


def _digits_of(number: int, bases: list[int]) -> list[int]:
    out = []
    for base in reversed(bases):
        number, digit = divmod(number, base)
        out.append(digit)
    return out[::-1]


class Surrogates:
    """Surrogates under one key."""

    def __init__(self, key: str):
        self.key = key.encode()

    def _number(self, *parts: object) -> int:
        text = "\x1f".join(map(str, parts)).encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key[:64], digest_size=32).digest(), "big")

    def _turned(self, kind: str, left: int, right: int, sizes: tuple[int, int]) -> tuple[int, int]:
        """A Feistel network: a keyed permutation of all pairs below ``sizes``."""
        for turn in range(8):
            if turn % 2:
                right = (right + self._number(kind, turn, hex(left))) % sizes[1]
            else:
                left = (left + self._number(kind, turn, hex(right))) % sizes[0]
        return left, right

    def permuted(self, kind: str, digits: str, valid: Callable[[str], bool]) -> str:
        """A keyed permutation of the digit strings of this length that are ``valid``, if this one is.

        Permuting all strings of the length until the result is valid
        permutes the valid ones; the others are permuted likewise.
        """
        half, n = len(digits) // 2, len(digits)
        bounded = valid(digits)
        while True:
            left, right = self._turned(kind, int(digits[:half] or 0), int(digits[half:]), (10 ** half, 10 ** (n - half)))
            digits = (str(left).zfill(half) if half else "") + str(right).zfill(n - half)
            if valid(digits) == bounded:
                return digits

    def name(self, part: str, gender: str) -> str:
        """Names of up to 10 Latin or 9 Cyrillic letters get 8 syllables, longer ones and those with other letters more."""
        plain = part.lower()
        script = "cyrillic" if re.search("[А-яЁё]", part) else "latin"
        letters = _LETTERS[script]
        if all(c in letters for c in plain):
            number, size = _number_of([letters.index(c) + 1 for c in plain], [len(letters) + 1] * len(plain)), 8
        else:
            number, size = int.from_bytes(plain.encode(), "big"), 12
        word = self._syllables(f"name {script}", number, size, 8, script) + _ENDINGS[script, gender]
        return word.upper() if part.isupper() and len(part) > 1 else word.capitalize()

    def _syllables(self, kind: str, number: int, size: int, step: int, script: str = "latin") -> str:
        """A keyed permutation of all numbers that fit as many syllables: ``size``, or so many ``step`` more."""
        while number >> 6 * size:
            size += step
        half = 1 << 3 * size
        left, right = self._turned(f"{kind} {size}", *divmod(number, half), (half, half))
        return "".join(_SYLLABLES[script][i] for i in _digits_of(left * half + right, [64] * size))

    def _mail_part(self, kind: str, text: str) -> str:
        """Usual characters give an even number of syllables, others an odd one."""
        if all(c in _MAIL_CHARACTERS for c in text):
            digits = [_MAIL_CHARACTERS.index(c) + 1 for c in text]
            return self._syllables(kind, _number_of(digits, [len(_MAIL_CHARACTERS) + 1] * len(digits)), 8, 2)
        return self._syllables(kind, int.from_bytes(text.encode(), "big"), 9, 2)

    def characters(self, kind: str, value: str) -> str:
        """A keyed permutation of the strings with letters, capitals and digits at the same places.

        Hexadecimal strings stay hexadecimal, and no other string becomes one
        or gets the prefix of an access key.
        """
        hexadecimal = re.compile("[0-9a-f]+").fullmatch
        bounded = bool(hexadecimal(value))
        alphabets = ["abcdef" if bounded and c.isalpha() else _alike(c) for c in value]
        shape = "\x1f".join([kind, "hex" if bounded else "", *(a[0] for a in alphabets)])
        half = len(value) // 2
        while True:
            halves = [value[:half], value[half:]]
            for turn in range(8):
                side = turn % 2
                seed = self._number(shape, turn, halves[1 - side]).to_bytes(32, "big")
                shifts = np.frombuffer(hashlib.shake_256(seed).digest(4 * len(halves[side])), "<u4").tolist()
                own = alphabets[half:] if side else alphabets[:half]
                halves[side] = "".join(a[(a.index(c) + s) % len(a)] for a, c, s in zip(own, halves[side], shifts))
            value = "".join(halves)
            if bool(hexadecimal(value)) == bounded and (kind != "secret" or not value.startswith("AKIA")):
                return value

    def of(self, kind: str, value: str, genders: dict[str, str] | None = None) -> str:
        """The surrogate of a value as it is written in a text; ``genders`` are those of names without title."""
        if kind in ("person", "name"):
            titles = _TITLES.match(value) if kind == "person" else None
            start = titles.end() if titles else 0
            gender = _gender(value[:start]) if titles else None
            return value[:start] + re.sub(r"[^\W\d_]+", lambda m: self.characters("initial", m[0]) if len(m[0]) == 1 else self.name(
                m[0], gender or (genders or {}).get(m[0].lower(), "n")), value[start:])
        if kind == "email":
            local, _, domain = value.rpartition("@")
            mailbox, host = self._mail_part("mailbox", local.lower()), self._mail_part("host", domain.lower())
            # Below the domains that are reserved for examples nobody can be reached.
            ending = domain.lower().rpartition(".")[2]
            return f"{mailbox}@{host}.example.{ending if ending in ('com', 'net', 'org') else 'com'}"
        if kind == "iban":
            plain = value.replace(" ", "")
            account = self.characters(f"iban {plain[:2]}", plain[4:])
            new = iter(f"{plain[:2]}{98 - _remainder(account + plain[:2] + '00'):02}{account}")
            return re.sub(r"\w", lambda _: next(new), value)
        if kind == "ip6":
            # The first of eight groups tells the kind of address.
            group, rest = divmod(int(ipaddress.IPv6Address(value)), 1 << 112)
            left, right = self._turned(f"ip6 {group}", *divmod(rest, 1 << 56), (1 << 56, 1 << 56))
            return str(ipaddress.IPv6Address((group << 112) + (left << 56) + right))
        if kind == "secret":
            return self.characters(kind, value) if not value.startswith("AKIA") else "AKIA" + self.characters("access key", value[4:])
        if kind == "ip":
            octets = "".join(o.zfill(3) for o in value.split("."))
            split = lambda d: [int(d[i:i + 3]) for i in (0, 3, 6, 9)]
            outside = lambda o: o[0] in (0, 10, 127) or o[0] > 223
            kept = outside(split(octets))
            return ".".join(map(str, split(self.permuted(kind, octets, lambda d: max(split(d)) < 256 and outside(split(d)) == kept))))
        digits = re.sub(r"\D", "", value)
        if kind == "card":
            # Ranges narrower than a first digit keep the four that tell them.
            fixed = 1 if len(digits) == 16 and digits[0] != "2" else 4
        else:
            fixed = max(digits[0] == "0", len(digits) - 10) if kind == "phone" else 0
        head = digits[:fixed]
        if kind == "card":
            real = passes_check_digit(digits)
            rest = self.permuted(kind + head, digits[fixed:], lambda d: passes_check_digit(head + d) == real)
        else:
            rest = self.permuted(kind + head, digits[fixed:], lambda d: d[0] not in "01" and d[3] not in "01")
        new = iter(head + rest)
        return re.sub(r"\d", lambda _: next(new), value)


def passes_check_digit(digits: str) -> bool:
    """The Luhn rule of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _remainder(account: str) -> int:
    """An account number with its country and check digits at the end, letters as 10 to 35, modulo 97."""
    return int("".join(str(int(c, 36)) for c in account)) % 97


def _is_real(kind: str, value: str) -> bool:
    """Whether an international account number or IPv6 address is one, and not just written like it."""
    if kind == "iban":
        plain = value.replace(" ", "")
        return _remainder(plain[4:] + plain[:4]) == 1
    try:
        return kind != "ip6" or not ipaddress.IPv6Address(value).is_loopback
    except ValueError:
        return False


def _gender(titles: str) -> str:
    """The gender that one of the titles tells."""
    return next((g for t in titles.replace(".", " ").split() if (g := TITLES[t]) != "n"), "n")


def _card_end(text: str, start: int, end: int) -> int:
    """Where the card number found here ends; ``start`` if it is none.

    Sixteen digits from 3 to 6 count even when mistyped; numbers of other
    lengths and ranges must pass the check digit.
    """
    digits = re.sub(r"\D", "", text[start:end])
    more = _LAST_GROUP.match(text, end)
    if len(digits) == 16 and more and not passes_check_digit(digits) and passes_check_digit(digits + more[0][1:]):
        return more.end()
    usual = len(digits) == 16 and digits[0] != "2"
    known = digits[0] != "2" or "2221" <= digits[:4] <= "2720"
    return end if usual or known and passes_check_digit(digits) else start


def _name_genders(text: str, entities: list[tuple[str, int, int]]) -> dict[str, str]:
    """The parts of all names in small letters, each with the gender of its first title that tells one."""
    genders: dict[str, str] = {}
    for kind, start, end in entities:
        if kind in ("person", "name"):
            titles = _TITLES.match(text, start, end) if kind == "person" else None
            gender = _gender(titles[0]) if titles else "n"
            for part in _NAME_WORD.findall(text, titles.end() if titles else start, end):
                if genders.get(part.lower(), "n") == "n":
                    genders[part.lower()] = gender
    return genders


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every entity in order; of a labelled secret only its value.

    Parts of a name found by a title or cue are found wherever they stand
    again as whole words with a capital.
    """
    found: list[tuple[str, int, int]] = []
    if not (_DIGIT_OR_AT.search(text) or any(hint in text for hint in _HINTS)):
        small = text.lower()
        if not any(hint in small for hint in _CUE_HINTS):
            return found
    at = 0
    while match := ENTITIES.search(text, at):
        kind = "secret" if match["value"] else match.lastgroup
        start, end = match.span("value" if match["value"] else kind)
        if not _is_real(kind, text[start:end]):
            # Something else may begin within.
            at = start + 4
            continue
        at = match.end()
        if kind == "card":
            end = _card_end(text, start, end)
        if end > start:
            found.append((kind, start, end))
    names = _name_genders(text, found)
    if not names:
        return found
    out, at = [], 0
    for entity in [*found, ("", len(text), len(text))]:
        out += [("name", *m.span()) for m in _NAME_WORD.finditer(text, at, entity[1]) if m[0].lower() in names]
        out.append(entity)
        at = entity[2]
    return out[:-1]


def replace_entities(text: str, surrogates: Surrogates) -> str:
    out, at = [], 0
    entities = find_entities(text)
    genders = _name_genders(text, entities)
    for kind, start, end in entities:
        out += [text[at:start], surrogates.of(kind, text[start:end], genders)]
        at = end
    return "".join([*out, text[at:]])


def surrogate_key() -> str:
    """The key in the environment variable SURROGATE_KEY; without one, a new random key that nobody knows.

    Only runs under the same key give a value the same surrogate.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the entities in ``text`` replaced; all other columns and rows stay as they are.

    Mail addresses, phone, card, account (IBAN) and social security numbers, IP
    addresses, access keys, labelled passwords and tokens, and names after a form of
    address or a cue such as "my name is" are replaced, with all later and
    earlier mentions of their parts in the same text.  Null and empty texts stay so.
    """
    surrogates = Surrogates(key)

    @F.pandas_udf("string")
    def replaced(text: pd.Series) -> pd.Series:
        return text.map(lambda t: None if t is None else replace_entities(t, surrogates))

    return docs.withColumn("text", replaced("text"))


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """The ``documents`` table with surrogates for personal data: doc_id, text and whether it changed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.col("text").alias("before"))
    return pseudonymise(docs, key or surrogate_key()).select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("before"))).alias("changed"))
