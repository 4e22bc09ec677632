"""PII entity types, with their detection patterns, normalisation rules and surrogate generators."""

from __future__ import annotations

import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from random import Random
from string import digits
from typing import NamedTuple

from layerloom.llm.person_names import find_names, make_name, build_name_prefilter

_ATTEMPTS_PER_CHARACTER = 16
_HEX_DIGITS = digits + "abcdef"
_KEY_PREFIX = re.compile(r"AKIA|ASIA|gh[pousr]_|")
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_OCTET_RANGES = {1: (1, 9), 2: (10, 99), 3: (100, 223)}


class Mention(NamedTuple):
    """A PII span. ``value`` is the normalised entity; ``form`` is its format mask, which is all a surrogate may reveal."""

    start: int
    end: int
    kind: str
    value: str
    form: str


@cache
def _alphabet(character: str) -> str:
    """Return the letters or digits of the same script and case, i.e. the same Unicode category and block."""
    if not character.isalnum():
        return character
    block = ord(character) & ~127
    category = unicodedata.category(character)
    return "".join(
        other
        for other in map(chr, range(block, block + 128))
        if unicodedata.category(other) == category
    )


def _mask_value(value: str) -> str:
    return "".join(_alphabet(character)[0] for character in value)


def _randomize_characters(form: str, random: Random, attempt: int = 0) -> str:
    """Generate a random string matching ``form``. Repeated retries prepend characters to enlarge the value space."""
    padded_form = (
        next(filter(str.isalnum, form), "a") * (attempt // _ATTEMPTS_PER_CHARACTER)
        + form
    )
    return "".join(random.choice(_alphabet(character)) for character in padded_form)


def _strip_separators(surface: str) -> str:
    return "".join(filter(str.isalnum, surface))


def _apply_before_last_dot(transform: Callable[..., str]) -> Callable[..., str]:
    def wrapper(address: str, *args) -> str:
        head, _, top_level_domain = address.rpartition(".")
        return f"{transform(head, *args)}.{top_level_domain}"

    return wrapper


def _luhn_sum(number: str) -> int:
    return sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(number))
    )


def _make_card(form: str, random: Random, attempt: int) -> str:
    body = form[0] + _randomize_characters(form[1:-1], random)
    return f"{body}{-_luhn_sum(body + '0') % 10}"


def _iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _make_iban(form: str, random: Random, attempt: int) -> str:
    country = form[:2]
    account = _randomize_characters(form[4:], random)
    return f"{country}{98 - _iban_remainder(f'{country}00{account}'):02d}{account}"


def _make_phone(form: str, random: Random, attempt: int) -> str:
    number = _randomize_characters(form, random, attempt)
    return f"{random.randint(2, 9)}{number[1:3]}{random.randint(2, 9)}{number[4:]}"


def _make_ssn(form: str, random: Random, attempt: int) -> str:
    return f"{random.randint(1, 899):03d}{random.randint(1, 99):02d}{random.randint(1, 9999):04d}"


def _make_ipv4(form: str, random: Random, attempt: int) -> str:
    use_full_range = attempt >= _ATTEMPTS_PER_CHARACTER
    return ".".join(
        str(random.randint(*(0, 255) if use_full_range else _OCTET_RANGES[len(octet)]))
        for octet in form.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(value)) >= 2**125 and any(
            digit in value for digit in digits
        )
    except ValueError:
        return False


def _make_hex(form: str, random: Random, attempt: int) -> str:
    padded_form = "f" * (attempt // _ATTEMPTS_PER_CHARACTER) + form
    return re.sub("f", lambda _: random.choice(_HEX_DIGITS), padded_form)


def _secret_form(value: str) -> str:
    prefix = _KEY_PREFIX.match(value)[0]
    return (
        prefix + _mask_value(value.removeprefix(prefix))
        if value.strip(_HEX_DIGITS)
        else "f" * len(value)
    )


def _make_secret(form: str, random: Random, attempt: int) -> str:
    prefix = _KEY_PREFIX.match(form)[0]
    return prefix + (_randomize_characters if form.strip("f") else _make_hex)(
        form.removeprefix(prefix), random, attempt
    )


class EntityKind(NamedTuple):
    """A PII entity type. ``pattern`` runs only on texts containing one of ``signs``; its last matched group is the span.

    ``cue`` is a looser prefilter pattern. It must match wherever ``pattern`` does, since texts matching no cue are
    treated as PII-free. It runs on Arrow's RE2, which has no lookaround and whose shorthand classes are ASCII-only.
    """

    signs: Sequence[str]
    pattern: str
    cue: str
    value: Callable[[str], str]
    make: Callable[[str, Random, int], str]
    form: Callable[[str], str] = _mask_value
    valid: Callable[[str], bool] = bool


# Ordered by priority: when spans overlap, the earlier entity type takes precedence.
ENTITY_KINDS = {
    "secret": EntityKind(
        ("=", ":", "AKIA", "ASIA", "_"),
        r"\b(A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36})\b"
        r"""|(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?([^\s"']{5,}[^\s"'.,;)])""",
        r"""A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|(?i:password|passwd|secret|token|ap.[_-]?key)["']? ?[=:]""",
        str,
        _make_secret,
        _secret_form,
        lambda value: not value.isalpha() and bool(_strip_separators(value)),
    ),
    "email": EntityKind(
        "@",
        r"(?<![\w.%+-])([\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,})",
        r"\S@\S+\.\S",
        str.lower,
        _apply_before_last_dot(_randomize_characters),
        _apply_before_last_dot(_mask_value),
    ),
    "iban": EntityKind(
        digits,
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2}",
        _strip_separators,
        _make_iban,
        lambda value: value[:2] + _mask_value(value[2:]),
        lambda value: len(value) >= 15 and _iban_remainder(value) == 1,
    ),
    "phone": EntityKind(
        digits,
        r"(?<![\w(])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![0-9])"
        r"|(?<!\w)\+(?:[17]|[0-9]{3}(?![0-9])|[0-9]{2})[ .-]?(\(?[0-9](?:[ .()-]{0,2}[0-9]){6,11})(?![0-9])",
        r"[0-9]{3}(?:\) ?|[ .-])[0-9]{3}[ .-][0-9]{4}|\+[0-9](?:[ .()-]{0,2}[0-9]){7}",
        _strip_separators,
        _make_phone,
    ),
    "card": EntityKind(
        digits,
        r"(?<!\w)(?<![0-9]\.)([2-6][0-9]{12,18}|[2-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))(?!\w)",
        r"[2-6][0-9]{3}(?:[ -]?[0-9]){9}",
        _strip_separators,
        _make_card,
        lambda value: value[0] + _mask_value(value[1:]),
        lambda value: _luhn_sum(value) % 10 == 0,
    ),
    "ssn": EntityKind(
        digits,
        r"(?<![\w-])((?!000)[0-8][0-9]{2}-[0-9]{2}-[0-9]{4})(?![\w-])",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        _strip_separators,
        _make_ssn,
    ),
    "ipv4": EntityKind(
        digits,
        rf"(?<!\w)(?<![0-9]\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])",
        r"[0-9](?:\.[0-9]{1,3}){3}",
        str,
        _make_ipv4,
    ),
    "ipv6": EntityKind(
        ":",
        r"(?<![\w:])([0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7})(?!:?\w)",
        r"[0-9A-Fa-f]{4}::?[0-9A-Fa-f]",
        str.lower,
        lambda form, random, _: _make_hex(form, random, 0),
        lambda value: value[0] + re.sub("[^:]", "f", value[1:]),
        _is_ipv6,
    ),
}


def build_pii_prefilter(given_names: Mapping[str, str]) -> str:
    """Combine all prefilters into one RE2 pattern. ``find_mentions`` finds nothing in texts that do not match it."""
    return "|".join(
        [
            *(kind.cue for kind in ENTITY_KINDS.values()),
            build_name_prefilter(given_names),
        ]
    )


def find_mentions(text: str, given_names: Mapping[str, str]) -> list[Mention]:
    """Return all PII mentions in a text as sorted, non-overlapping spans."""
    mentions, covered_offsets = [], set()
    for mention in _find_candidate_mentions(text, given_names):
        if covered_offsets.isdisjoint(span := range(mention.start, mention.end)):
            mentions.append(mention)
            covered_offsets.update(span)
    return sorted(mentions)


def make_surrogate(kind: str, form: str, random: Random, attempt: int) -> str:
    """Generate a synthetic value for an entity type and format mask. Later attempts sample a larger value space."""
    return (make_name if kind == "name" else ENTITY_KINDS[kind].make)(
        form, random, attempt
    )


def match_formatting(surface: str, kind: str, value: str) -> str:
    """Format ``value`` with the separators and casing of the span it replaces."""
    if kind == "name":
        return value.upper() if surface.isupper() else value.capitalize()
    if ENTITY_KINDS[kind].value is str:
        return value
    positions = [
        i for i, character in enumerate(surface) if ENTITY_KINDS[kind].value(character)
    ]
    formatted = list(surface)
    prefix_length = len(value) - len(positions)
    for i, character in zip(positions, value[prefix_length:]):
        formatted[i] = character.upper() if surface[i].isupper() else character
    return value[:prefix_length] + "".join(formatted)


def _find_candidate_mentions(
    text: str, given_names: Mapping[str, str]
) -> Iterator[Mention]:
    for name, kind in ENTITY_KINDS.items():
        if any(marker in text for marker in kind.signs):
            for match in re.finditer(kind.pattern, text):
                if kind.valid(value := kind.value(match[match.lastindex])):
                    yield Mention(
                        *match.span(match.lastindex), name, value, kind.form(value)
                    )
    for start, end, form in find_names(text, given_names):
        yield Mention(start, end, "name", text[start:end].lower(), form)
