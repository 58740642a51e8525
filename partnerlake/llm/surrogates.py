"""Keyed surrogates for private data in texts: e-mail and network addresses, phone, card, bank
account and social security numbers, secrets, and names of people.

A surrogate comes from a keyed permutation of all values of the same format: letters become
letters of the same script and case, digits become digits, punctuation stays. One value has one
surrogate in every document. A name is found after a title, and from then on everywhere in its
text. Given and family names are replaced apart, so relatives keep a common name and two people
differ whenever their names do. A new given name is made of syllables and ends like names of its
gender.

A surrogate could equal another one or another real value. All values found in the corpus are
checked for both, and those concerned get another surrogate."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from functools import lru_cache
from math import prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlake.llm.storage import stored
from partnerlake.session import ensure_work_dir

#: Titles before a name, by gender; `n` says nothing about it.
TITLES = {"f": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "Г-жа"),
          "m": ("Mr", "Herr", "Monsieur", "Sr", "Señor", "Г-н"),
          "n": ("Dr", "Prof")}
#: Consonants and vowels of new given names by script, the vowel that ends women's names first.
SYLLABLES = {"LATIN": ("bdfgklmnprstvz", "aeiou"), "CYRILLIC": ("бвгдзклмнпрст", "аеиоу")}
#: How keys of well-known cloud services begin.
KEY_STARTS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "sk_live_", "sk-", "xoxb-", "xoxp-")
VOWELS = set("aeiouyаеиоуыэюяαεηιουω")
ROUNDS = 8            # of the permutation
WIDEN_AFTER = 8       # attempts after which a format is too crowded and surrogates grow longer

_TITLE = "|".join(sorted((t for ts in TITLES.values() for t in ts), key=len, reverse=True))
_LABEL = r"(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']?\s*[:=]"
_WORD = r"[^\W\d_](?:\w|['’-](?!s\b)(?=\w))+"  # of a name, without a genitive 's
_HEX = "[0-9A-Fa-f]{1,4}"
FOUND = re.compile(
    rf"(?=[tspaTSPA])(?P<label>{_LABEL}\s*[\"']?)(?P<secret>[^\s\"']{{6,}})"
    r"|(?<!\w)(?:"  # all else starts with a word, which is quickly told
    r"(?<![.+-])(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    rf"|\b(?:{'|'.join(KEY_STARTS)})(?:(?=[\w-]*\d)|(?<=AKIA|ASIA)(?=[A-Z]{{16}}\b))(?P<cloud_key>[\w-]{{16,}})"
    r"|(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d))(?!\.?\d)"
    rf"|(?<![\w:.])(?P<ip6>(?:{_HEX}:){{7}}{_HEX}"
    rf"|(?=[A-Fa-f:]*\d){_HEX}(?::{_HEX}){{0,5}}::{_HEX}(?::{_HEX}){{0,5}})(?![\w:])"
    r"|\b(?P<iban>[A-Z]{2}\d\d(?=(?:[ A-Z]*\d){8})(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b"
    r"|(?<![\w+-])(?P<ssn>\d{3}-\d\d-\d{4})(?![\w-])"
    r"|(?<![\w+])(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7})(?!\d)"
    r"|(?<!\w)(?P<phone>\+\d{1,3}(?:[ .-]?\(?\d{2,}\)?){2,}|\(\d{3}\) ?\d{3}-\d{4}"
    r"|(?<![.-])(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,5})(?![.-]?\d))(?!\d)"
    rf"|\b(?P<title>{_TITLE})\.? (?:(?:{_TITLE})\.? )*(?:[^\W\d_]\. ?){{0,3}}(?P<name>{_WORD}(?: {_WORD})?))")
SIGN = re.compile(r"[@\d]")
LABEL_PARTS = ("token", "secret", "passw", "key")  # one is in every label of a secret
NAME_WORD = re.compile(_WORD)


def _likely(text: str) -> bool:
    """Whether private data may be in a text: a test many times cheaper than `FOUND`."""
    if SIGN.search(text) or any(title in text for titles in TITLES.values() for title in titles) \
            or "AKIA" in text or "ASIA" in text:
        return True
    lower = text.casefold()
    return any(part in lower for part in LABEL_PARTS)


def find(text: str | None) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of the private data in a text, in order.

    Names need capitals. Their kind is `person_` and the gender of the title for a given and a
    family name, `given_` and the gender, or `family`. A name after a title is also found where
    it stands without one, whole or in part."""
    if not text or not _likely(text):
        return []
    found, titled = [], []
    for m in FOUND.finditer(text):
        kind, value = m.lastgroup, m[m.lastgroup]
        if kind == "name":
            words = value.split(" ")
            if words[0][0].isupper():
                gender = next(g for g, titles in TITLES.items() if m["title"] in titles)
                titled.append((m.start(kind), words if words[-1][0].isupper() else words[:1], gender))
        else:
            found.append((m.start(kind), m.end(kind), "secret" if kind == "cloud_key" else kind, value))
    return sorted(found + _people(text, titled, found)) if titled else found


def _people(text: str, titled: list[tuple[int, list[str], str]], taken: list[tuple]) -> list[tuple[int, int, str, str]]:
    """Every mention, outside the spans `taken`, of the people named after titles: (start, words,
    gender). A single name after a title is a family name, unless the text has it as a given one."""
    roles = {}
    for _, words, gender in titled:
        if len(words) == 2 and roles.get(words[0], "given_n") == "given_n":
            roles[words[0]] = f"given_{gender}"
    for _, words, _ in titled:
        roles.setdefault(words[-1], "family")
    spans, at, found = iter([*taken, (len(text), len(text))]), (0, 0), []
    for m in NAME_WORD.finditer(text):
        while at[1] <= m.start():
            at = next(spans)
        role = roles.get(m[0])
        if role is None or m.end() > at[0]:
            continue
        last = found[-1] if found else None
        if last and last[2].startswith("given") and role == "family" and text[last[1]:m.start()] == " ":
            found[-1] = (last[0], m.end(), "person" + last[2][5:], f"{last[3]} {m[0]}")
        else:
            found.append((m.start(), m.end(), role, m[0]))
    return found


def parts(kind: str, value: str) -> list[tuple[str, str]]:
    """The kinds and values that are replaced one by one: two for a whole name."""
    if not kind.startswith("person"):
        return [(kind, value)]
    given, family = value.split(" ")
    return [("given" + kind[6:], given), ("family", family)]


@lru_cache(maxsize=1 << 16)
def alphabet(c: str) -> str:
    """The characters that may replace one: digits for a digit, vowels or consonants of the same
    case and Unicode neighbourhood for a letter, nothing else for the rest."""
    if "0" <= c <= "9":
        return "0123456789"
    if not c.isalpha():
        return c

    def kind(x: str) -> tuple:
        return unicodedata.category(x), unicodedata.normalize("NFD", x)[0].lower() in VOWELS
    width = 128 if c.isascii() else 16  # wider, rare letters would come in
    start = ord(c) // width * width
    return "".join(x for x in map(chr, range(start, start + width)) if kind(x) == kind(c))


def permute(digits: list[int], bases: list[int], key: bytes) -> list[int]:
    """A keyed permutation of all lists of numbers below the given bases, by a Feistel network:
    each half is shifted in turn by a hash of the other."""
    half = len(digits) // 2
    sides = [digits[:half], digits[half:]]
    radix = [bases[:half], bases[half:]]

    def number(ds: list[int], bs: list[int]) -> int:
        n = 0
        for d, b in zip(ds, bs):
            n = n * b + d
        return n

    values = [number(*side) for side in zip(sides, radix)]
    sizes = [prod(bs) for bs in radix]
    for r in range(ROUNDS):
        turn = r % 2
        said = b"%d %d %d" % (r, values[1 - turn], len(digits))
        width = sizes[turn].bit_length() // 8 + 9
        values[turn] = (values[turn] + int.from_bytes(
            hashlib.shake_128(key + said).digest(width), "big")) % sizes[turn]
    out = []
    for value, bs in zip(values, radix):
        part = []
        for b in reversed(bs):
            value, d = divmod(value, b)
            part.append(d)
        out += reversed(part)
    return out


def permute_text(text: str, key: bytes, symbols=alphabet) -> str:
    """The text with each character replaced by one of its own alphabet."""
    choices = [symbols(c) for c in text]
    places = permute([a.index(c) for a, c in zip(choices, text)], [len(a) for a in choices], key)
    return "".join(a[p] for a, p in zip(choices, places))


def _luhn(digits: str) -> int:
    """The check digit that belongs after the digits."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _iban_check(country: str, account: str) -> str:
    """The two check digits of a bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def given_name(gender: str, script: str, like: str, key: bytes, more: int) -> str:
    """A made-up given name about as long as `like`, with `more` syllables: women's names end in a
    vowel, men's in a consonant. Without a known gender, the ending of `like` decides."""
    consonants, vowels = SYLLABLES[script]
    picks = hashlib.shake_128(key + like.encode()).digest(2 * (n := max(3, (len(like) + 1) // 2) + more))
    name = "".join(consonants[c % len(consonants)] + vowels[v % len(vowels)] for c, v in zip(picks[:n], picks[n:]))
    return name[:-1] + (vowels[0] if gender == "f" or gender == "n" and like[-1] == vowels[0] else "")


def canonical(kind: str, value: str) -> str:
    """What makes two mentions the same: case doesn't matter except in secrets."""
    lower = value.lower()
    return value if kind == "secret" or len(lower) != len(value) else lower


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement for a value, in the case of the value."""
    plain = canonical(kind, value)
    key = hashlib.blake2b(f"{kind} {attempt}".encode(), key=key[:64]).digest()
    more = plain[-1] * max(0, attempt - WIDEN_AFTER)
    if kind == "email":
        local, _, host = plain.partition("@")
        name, _, top = host.rpartition(".")
        new = f"{permute_text(local + local[-1] * len(more), key)}@{permute_text(name, key)}.{top}"
    elif kind == "ip":
        new = ".".join(map(str, permute([int(x) for x in plain.split(".")], [256] * 4, key)))
    elif kind == "ip6":
        new = permute_text(plain, key, _hexadecimal)
    elif kind == "iban":
        country, account = plain[:2], permute_text(plain[4:].replace(" ", ""), key)
        signs = iter(_iban_check(country, account) + account)
        new = country + re.sub(r"\w", lambda _: next(signs), plain[2:]) + more
    elif kind == "card":
        digits = re.sub(r"\D", "", plain)
        body = permute_text(digits[:-1], key)
        digits = iter(body + str((_luhn(body) + int(digits[-1]) - _luhn(digits[:-1])) % 10))
        new = re.sub(r"\d", lambda _: next(digits), plain) + more
    elif kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)|", plain)[0]
        new = country + permute_text(plain[len(country):] + more, key)
    elif kind == "secret":
        new = permute_text(plain + more, key, _hexadecimal if re.fullmatch("[0-9a-f]+", plain) else alphabet)
    elif kind.startswith("given") and (script := unicodedata.name(plain[0], "").split(" ")[0]) in SYLLABLES:
        new = given_name(kind[-1], script, plain, key, attempt)
    elif kind == "family" or kind.startswith("given"):
        new = permute_text(plain + plain[-1] * attempt, key)  # names have no fixed length, so they grow at once
    else:
        new = permute_text(plain + more, key)
    return _like(value, new)


def _hexadecimal(c: str) -> str:
    return "0123456789abcdef" if c.isalnum() else c


def _like(value: str, new: str) -> str:
    """`new` with capitals where `value` has them."""
    shape = value.ljust(len(new), "A" if len(value) > 1 and value.isupper() else " ")
    return "".join(n.upper() if v.isupper() and len(n.upper()) == 1 else n for n, v in zip(new, shape))


def _all_values(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(of, kind, value) for the private data of every text; `of` is a hash of id and text."""
    @F.pandas_udf("array<struct<kind: string, value: string>>")
    def values(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "value": v} for k, v in {
            (k, canonical(k, v)) for *_, kind, value in find(t) for k, v in parts(kind, value)}] for t in texts], dtype=object)
    return (docs.select(F.xxhash64(id_col, text_col).alias("of"), F.explode(values(F.col(text_col))).alias("v"))
            .select("of", "v.*"))


def _retried(values: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt) of the values whose first surrogate is taken, by another value's
    surrogate or as a real value. Each round tries those again until none is left. New names get
    longer with each attempt, so few rounds do for any number of names."""
    @F.pandas_udf("string")
    def named(kinds: pd.Series, plain: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([canonical(k, surrogate(k, v, key, a)) for k, v, a in zip(kinds, plain, attempts)],
                         dtype=object)

    new = named("kind", "value", "attempt").alias("new")
    tried = values.select("kind", "value").distinct().withColumn("attempt", F.lit(0)).select("*", new).checkpoint()
    while True:
        real = tried.select(F.col("value").alias("new")).distinct()
        first = tried.groupBy("new").agg(F.min(F.struct("attempt", "kind", "value")).alias("first"), F.count("*").alias("n"))
        shared = (tried.join(first.where("n > 1"), "new")
                  .where(F.struct("attempt", "kind", "value") != F.col("first")))
        taken = (tried.join(real, "new").select("kind", "value")
                 .union(shared.select("kind", "value")).distinct().withColumn("again", F.lit(1)).checkpoint())
        if taken.isEmpty():
            return tried.where("attempt > 0").select("kind", "value", "attempt")
        tried = (tried.join(taken, ["kind", "value"], "left")
                 .select("kind", "value", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))
                 .select("*", new).checkpoint())


def replace_private(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with surrogates in `text_col` and the added column n_replaced.

    Texts without private data stay as they are, an empty one too; a null text stays null with
    none replaced. Long texts are read whole. An existing column n_replaced is replaced. Null or
    repeated ids and repeated rows don't matter, as a value has one surrogate everywhere; a table
    without rows gives none."""
    ensure_work_dir(docs.sparkSession)
    values = _all_values(docs, id_col, text_col)
    retried = stored(_retried(values, key), "surrogate-retries")
    tries = (values.join(retried, ["kind", "value"]).groupBy(F.col("of").alias("__of"))
             .agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("__tries")))

    @F.pandas_udf("text string, n_replaced int")
    def replaced(texts: pd.Series, tries: pd.Series) -> pd.DataFrame:
        rows = []
        for text, again in zip(texts, tries):
            attempts = {} if again is None else {(t["kind"], t["value"]): t["attempt"] for t in again}
            pieces, end, n = [], 0, 0
            for start, stop, kind, value in find(text):
                new = " ".join(surrogate(k, v, key, attempts.get((k, canonical(k, v)), 0)) for k, v in parts(kind, value))
                pieces += (text[end:start], new)
                end, n = stop, n + 1
            rows.append(("".join(pieces) + text[end:] if n else text, n))
        return pd.DataFrame(rows, columns=["text", "n_replaced"])

    text = F.col(text_col)
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_replaced")]
    return (docs.join(tries, F.xxhash64(id_col, text_col) == F.col("__of"), "left")
            .select(*rest, replaced(text, F.col("__tries")).alias("__new"))
            .select(*rest, F.col("__new.text").alias(text_col), "__new.n_replaced"))
