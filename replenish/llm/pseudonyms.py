"""PII: personal numbers, dates and addresses replaced by keyed pseudonyms of the same format.

A value is permuted within its format by a Feistel network, so equal values get
equal pseudonyms in every document, different values stay different, and only
the holder of the key can tell which is which. Numbers and dates are validated
first: a card number must pass its check digit, a date must exist.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from replenish.llm.feistel import permute, permute_below
from replenish.llm.frames import documents

#: Spark hides the values of settings with this word in its logs.
KEY_SETTING = "spark.replenish.pseudonym.secret"
CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4)}
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73049  # up to 2099-12-31


def _characters(text: str, key: bytes) -> str:
    """Permutes letters and digits, each within its kind; all else stays in place."""
    kinds = [("0", 10) if c in "0123456789" else ("a", 26) if "a" <= c <= "z" else ("A", 26) if "A" <= c <= "Z" else None for c in text]
    where = [k for k, kind in enumerate(kinds) if kind]
    new = permute([ord(text[k]) - ord(kinds[k][0]) for k in where], [kinds[k][1] for k in where], key) if where else []
    out = list(text)
    for k, digit in zip(where, new):
        out[k] = chr(ord(kinds[k][0]) + digit)
    return "".join(out)


def check_digit(digits: str) -> int:
    """The digit that completes a card number (Luhn)."""
    doubled = [int(c) * (2 - k % 2) for k, c in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def card_spans(run: str) -> list[tuple[int, int]]:
    """Where valid card numbers are in a run of digit groups, which may have other numbers beside them.

    The usual groupings come first, then the whole run, then other groups of which all but the last have four digits or more.
    """
    groups = [m.span() for m in re.finditer("[0-9]+", run)]
    found = []
    for first in range(len(groups)):
        sizes: list[int] = []
        for last in range(first, len(groups)):
            sizes.append(groups[last][1] - groups[last][0])
            if sum(sizes) > 19:
                break
            usual, whole = len(sizes) == 1 or tuple(sizes) in CARD_GROUPS, len(sizes) == len(groups)
            if sum(sizes) >= 13 and (usual or whole or min(sizes[:-1]) >= 4):
                digits = re.sub("[^0-9]", "", run[groups[first][0] : groups[last][1]])
                if check_digit(digits[:-1]) == int(digits[-1]):
                    found.append((not usual, not whole, groups[first][0], groups[last][1]))
    spans: list[tuple[int, int]] = []
    for *_, start, end in sorted(found):
        if all(end <= x or start >= y for x, y in spans):
            spans.append((start, end))
    return spans


def _card(text: str, key: bytes) -> str:
    """Keeps the grouping and a valid check digit."""
    body = _characters(re.sub("[^0-9]", "", text)[:-1], key)
    new = iter(body + str(check_digit(body)))
    return re.sub("[0-9]", lambda _: next(new), text)


def _address(found: re.Match, key: bytes) -> str | None:
    octets = [int(x) for x in found[0].split(".")]
    return ".".join(map(str, permute(octets, [256] * 4, key))) if max(octets) < 256 else None


def _long_address(found: re.Match, key: bytes) -> str | None:
    """An IPv6 address; its groups keep their places and lengths."""
    text = found[0]
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return None
    where = [k for k, c in enumerate(text) if c != ":"]
    if not where:
        return None
    out = list(text)
    for k, digit in zip(where, permute([int(text[k], 16) for k in where], [16] * len(where), key)):
        out[k] = f"{digit:X}" if text.isupper() else f"{digit:x}"
    return "".join(out)


def _account_check(country: str, account: str) -> int:
    """The two check digits of a bank account number (IBAN)."""
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


def _account(found: re.Match, key: bytes) -> str | None:
    """Keeps the country, the grouping and valid check digits."""
    text = found[0]
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _account_check(plain[:2], plain[4:]) != int(plain[2:4]):
        return None
    body = _characters(plain[4:], key)
    new = iter(f"{plain[:2]}{_account_check(plain[:2], body):02}{body}")
    return re.sub("[A-Z0-9]", lambda _: next(new), text)


def _social_security(found: re.Match, key: bytes) -> str | None:
    """A number of the form 123-45-6789; new ones are valid too."""
    valid = lambda text: text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000"
    new = found[0]
    if not valid(new):
        return None
    while True:
        new = _characters(new, key)
        if valid(new):
            return new


def _date(found: re.Match, key: bytes) -> str | None:
    """Keeps the order of the fields, their separator and their width.

    With slashes the month comes first, unless it cannot; such a day-first date stays one that can only be read so.
    """
    text = found[0]
    mark = re.search(r"\D", text)[0]
    fields = text.split(mark)
    year_first, day_only = len(fields[0]) == 4, mark == "/" and 12 < int(fields[0]) < 32
    places = (0, 1, 2) if year_first else (2, 0, 1) if mark == "/" and not day_only else (2, 1, 0)
    try:
        day = dt.date(*(int(fields[k]) for k in places)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    day = permute_below(day, DAYS, key)
    while day_only and dt.date.fromordinal(day + FIRST_DAY).day <= 12:
        day = permute_below(day, DAYS, key)
    new = dt.date.fromordinal(day + FIRST_DAY)
    for k, value in zip(places, (new.year, new.month, new.day)):
        fields[k] = str(value).zfill(len(fields[k]))
    return mark.join(fields)


def _phone(found: re.Match, key: bytes) -> str | None:
    """Keeps the country code or the leading zero; the rest is permuted."""
    text = found[0]
    if not 8 <= sum(c.isdigit() for c in text) <= 15:
        return None
    head = re.match(r"\+\d{1,3}(?=\D)|\+|\(?0|", text)[0]
    return head + _characters(text[len(head) :], key)


def _email(found: re.Match, key: bytes) -> str:
    """Keeps the top-level domain and the punctuation."""
    head, dot, top = found[0].rpartition(".")
    return _characters(head, key) + dot + top


def _secret(found: re.Match, key: bytes) -> str:
    """Keeps what marks the value as a credential."""
    return found["lead"] + _characters(found["value"], key)


#: What to look for: a text that holds none of the signs is not searched for the kind. The first kind wins where two overlap.
KINDS: dict[str, tuple[str, str, Callable[..., str | None]]] = {
    "email": ("@", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),
    "secret": (
        "AKIA|ASIA|[=:_-]",
        r"(?P<lead>\b(?:AKIA|ASIA)(?=[A-Z0-9]{16}\b)|\b(?:gh[opusr]_|github_pat_|glpat-|xox[abprs]-|sk[-_](?:live_|test_|proj-)?)(?=[A-Za-z0-9_-]{16})|\b(?i:password|passwd|secret|token|api_?key)\s*[=:]\s*[\"']?)(?P<value>[A-Za-z0-9_/+-]{8,})",
        _secret,
    ),
    "account": ("[A-Z]{2}[0-9]{2}", r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)", _account),
    "social_security": ("-", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", _social_security),
    "long_address": (":[0-9A-Fa-f:]*:", r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])", _long_address),
    "address": ("[0-9]", r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])", _address),
    "date": (
        "[0-9]",
        r"(?<![\w/.-])(?:[0-9]{4}([/.-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([/.-])[0-9]{1,2}\2[0-9]{4})(?=T[0-9]{2}:?[0-9]{2}|(?!\w|[/.-][0-9]))",
        _date,
    ),
    "card": ("[0-9]", r"(?<![\w+])(?<![0-9]\.)[0-9](?:[ -]?[0-9]){12,}(?!\w)", _card),
    "phone": (
        "[0-9]",
        # In any grouping after a country code other than 1, then in the North American one, then after a leading zero.
        r"(?<![\w.])(?:\+(?!1[ .(-])[0-9](?:[ .()/-]{0,3}[0-9]){7,14}"
        r"|(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{3}[ .-])|\([0-9]{2,4}\))[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}"
        # Without a sign of being one, three groups are a phone number only if the last has four digits.
        r"|[0-9]{3}[ .-][0-9]{3}[ .-]?[0-9]{4}"
        r"|\(?0[1-9][0-9]{0,4}(?:\)[ ]?|[ /-])[0-9]{2,}(?:[ -][0-9]{2,})*)(?!\w)",
        _phone,
    ),
}


def pseudonymise_text(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with every personal value replaced, and how many of each kind there were."""
    found: list[tuple[int, int, int, str]] = []
    left = text
    for rank, (kind, (sign, pattern, replace)) in enumerate(KINDS.items()):
        if not re.search(sign, text):
            continue
        if kind in ("card", "phone"):
            # Digits of other values are neither part of a number nor hide one beside them.
            characters = list(text)
            for _, start, end, _ in found:
                characters[start:end] = "x" * (end - start)
            left = "".join(characters)
        for match in re.finditer(pattern, left):
            if kind == "card":
                at = match.start()
                found += [(rank, at + start, at + end, _card(match[0][start:end], key)) for start, end in card_spans(match[0])]
            elif (new := replace(match, key)) is not None:
                found.append((rank, match.start(), match.end(), new))
    found.sort(key=lambda x: (x[1], x[0]))
    parts, counts, at = [], dict.fromkeys(KINDS, 0), 0
    for rank, start, end, new in found:
        if start >= at:
            parts += [text[at:start], new]
            counts[list(KINDS)[rank]] += 1
            at = end
    return "".join([*parts, text[at:]]), counts


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """doc_id, the text with pseudonyms, and the number of values replaced, by kind, for each row of `docs`.

    Null texts stay null and have no values. Other columns of `docs` are not used. Rows are independent, so
    repeated rows give repeated results. `key` is the secret that links values to pseudonyms.
    """

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [(None, dict.fromkeys(KINDS, 0)) if text is None else pseudonymise_text(text, key) for text in batch["text"]]
            out = pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text": [text for text, _ in done]})
            for kind in KINDS:
                out[f"n_{kind}"] = [counts[kind] for _, counts in done]
            yield out

    counts = ", ".join(f"n_{kind} int" for kind in KINDS)
    return docs.select("doc_id", "text").mapInPandas(replace, f"doc_id long, text string, {counts}")


def pseudonymise_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the personal values of every document, under the secret of the setting `KEY_SETTING`, which must be set."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        raise ValueError(f"set {KEY_SETTING}: whoever knows the secret can reverse the pseudonyms")
    return pseudonymise(documents(spark, data_dir), key.encode())
