"""PII entity types: regex detection of structured identifiers, and surrogate generation for every type.

An entity is a ``kind`` and a canonical ``value``, so ``+1 (202) 555-0143`` and ``202.555.0143`` are the same entity.
A surrogate is a replacement canonical value, formatted to match the separators and case of each mention.
"""

import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable
from functools import cache
from random import Random
from typing import NamedTuple

import regex

from bookchit.llm.names import SURNAME, generate_name, detect_script

# Cheap prefilter that matches every line containing a mention.
PREFILTER_PATTERN = r"[0-9@:=_]|AKIA"
_LINE_PREFILTER = re.compile(PREFILTER_PATTERN)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# An area code with the trunk prefix 0, as dialled domestically in most countries.
_AREA_CODE = r"(?:\(0[1-9][0-9]{0,3}\)|0[1-9][0-9]{0,3})"
# A country calling code or the trunk prefix 0. One- and two-digit codes are listed; all others have three digits.
_DIALLING_PREFIX = re.compile(
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|...)|0"
)
_SECRET_NAME = r"(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)"
# Context keywords that identify unformatted digits as a phone or social security number.
_PHONE_LABEL = r"\b(?i:call|cell|fax|mobile|phone|tel|tél|telefon|teléfono|telephone|téléphone|whatsapp)"
_SSN_LABEL = r"\b(?i:ssn|social security)"
_LABEL_SUFFIX = r"(?: (?i:number|no|me|us))?(?: (?:is|at|on))?\.? ?[:#]? ?"
# Street types, grouped by their position in an address, and the particles that can precede a street name.
_STREET_AFTER_NAME = (
    "Avenue|Ave|Boulevard|Blvd|Crescent|Drive|Lane|Ln|Parkway|Road|Rd|Street|St|Terrace"
)
_STREET_UNLESS_AFTER_YEAR = "Circle|Close|Court|Place|Square|Way"
_STREET_BEFORE_NUMBER = "Allee|Gasse|Platz|Straße|Strasse|Weg"
_STREET_AFTER_NUMBER = "[Aa]venue|[Bb]oulevard|[Rr]ue"
_STREET_FIRST = "Avenida|Calle|Corso|Paseo|Piazza|Plaza|Viale|Via"
_STREET_SUFFIX = "allee|gasse|platz|straße|strasse|weg"
_STREET_ABBREVIATIONS = dict(
    ave="avenue", blvd="boulevard", ln="lane", rd="road", st="street", strasse="straße"
)
_STREET_WORD = f"{_STREET_AFTER_NAME}|{_STREET_UNLESS_AFTER_YEAR}|{_STREET_BEFORE_NUMBER}|{_STREET_AFTER_NUMBER}|{_STREET_FIRST}"
_STREET_NAME = r"\p{Lu}\p{Ll}++(?:[ -]\p{Lu}\p{Ll}++){0,2}"
_PARTICLES = "(?:(?:de|dei|del|della|des|du|la|las|los) ){0,2}"
_HOUSE_NUMBER = r"(?<![\w.,/-])[1-9][0-9]{0,4}[A-Da-d]?(?![.,/-]?\w)"
_ORDINAL = "[1-9][0-9]{0,2}(?:st|nd|rd|th)"
# The address components to replace: the house number and each word of the street name.
_ADDRESS_PART = regex.compile(
    rf"{_ORDINAL}|[0-9]+|\b(?!(?:{_STREET_WORD}|Box|Postfach)\b)\p{{Lu}}\p{{Ll}}+?(?=(?:{_STREET_SUFFIX})?\b)"
)
# One pattern per entity type. If two match at the same offset, the one listed first takes precedence.
_ENTITY_PATTERNS = {
    "secret": rf"""(?<={_SECRET_NAME}["']? ?[:=] ?["'])[^\s"']{{8,}}(?=["'])"""
    rf"|(?<={_SECRET_NAME} ?[:=] ?)(?=[\w+/-]{{0,64}}[0-9])[\w+/-]{{8,}}"
    r"|\bAKIA[A-Z0-9]{16}\b|\bgh[pousr]_[A-Za-z0-9]{36,}",
    # A domain has at most 127 labels. Without that bound, a long run of dots takes quadratic time.
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.){1,126}\p{L}{2,}",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [0-9]{1,3})?)\b",
    "ipv4": rf"(?<![0-9]\.?){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])",
    "ipv6": r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!:?\w)",
    "mac": r"(?<!\w|\b[0-9A-Fa-f]{2}:)[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}(?!:?\w)",
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?\w)"
    rf"|(?=[0-9])(?<={_SSN_LABEL}{_LABEL_SUFFIX})[0-9]{{3}} ?[0-9]{{2}} ?[0-9]{{4}}\b",
    "card": r"(?<![0-9]\.?)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
    "phone": r"(?<![\w+])(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}(?![0-9])"
    r"|(?<![\w+])\+[1-9](?:[ .-]?\(?[0-9]\)?){6,14}[0-9](?![0-9])"
    r"|(?<![\w+]|[0-9][ .,-])(?:(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2}) [2-9][0-9]{2} [0-9]{4}(?![0-9])"
    rf"|(?:{_AREA_CODE}(?P<gap>[ .-])[0-9]{{2,4}}(?:(?P=gap)[0-9]{{2,4}}){{1,3}}"
    rf"|{_AREA_CODE}[ /-][0-9]{{5,8}})(?![0-9]|:[0-9]))"
    rf"|(?=[0-9])(?<={_PHONE_LABEL}{_LABEL_SUFFIX})(?:1?[2-9][0-9]{{9}}|0[1-9][0-9]{{8,10}})\b",
    "address": rf"{_HOUSE_NUMBER}(?:(?: [NESW]\.?)? (?:{_STREET_NAME}|{_ORDINAL}) (?:{_STREET_AFTER_NAME})"
    rf"|(?<!\b(?:1[89]|20)[0-9]{{2}}) {_STREET_NAME} (?:{_STREET_UNLESS_AFTER_YEAR})"
    rf"|,? (?:{_STREET_AFTER_NUMBER}) {_PARTICLES}{_STREET_NAME})\b"
    rf"|(?=\p{{Lu}})\b(?:(?:{_STREET_FIRST}) {_PARTICLES}{_STREET_NAME},?"
    rf"|P\.? ?O\.? Box|Postfach|\p{{Lu}}\p{{Ll}}++ (?:{_STREET_BEFORE_NUMBER})"
    rf"|\p{{Lu}}\p{{Ll}}++(?<=\p{{Ll}}(?:{_STREET_SUFFIX}))) {_HOUSE_NUMBER}",
}
_ANY_ENTITY_PATTERN = regex.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _ENTITY_PATTERNS.items())
)
_MIN_NATIONAL_DIGITS = 10
_STANDARD_CARD_DIGITS = 16
_MAX_EXACT_FORMAT_ATTEMPTS = 8


class Mention(NamedTuple):
    """An entity at character offsets ``start`` to ``end``. Only names have a ``role``: a gender or ``surname``."""

    start: int
    end: int
    kind: str
    value: str
    role: str = ""


def find_mentions(text: str) -> list[Mention]:
    """Return non-overlapping mentions in order, excluding names. A bad check digit alone does not reject a match."""
    line_spans = (
        line.span()
        for line in re.finditer(".+", text)
        if _LINE_PREFILTER.search(line[0])
    )
    matches = (
        match
        for span in line_spans
        for match in _ANY_ENTITY_PATTERN.finditer(text, *span)
    )
    mentions = (
        Mention(
            *match.span(),
            match.lastgroup,
            _ENTITY_HANDLERS[match.lastgroup].value(match[0]),
        )
        for match in matches
    )
    return [mention for mention in mentions if any(map(str.isalnum, mention.value))]


def generate_surrogate(
    key: bytes, kind: str, value: str, role: str, attempt: int
) -> str:
    """Generate a surrogate that is deterministic given the arguments and unpredictable without ``key``."""
    random = Random(
        hmac.digest(key, f"{kind}{role}\0{attempt}\0{value}".encode(), "sha256")
    )
    if kind == "name" and (name := generate_name(value, role, random, attempt)):
        return name
    return _ENTITY_HANDLERS[kind].invent(
        value, random, attempt // _MAX_EXACT_FORMAT_ATTEMPTS
    )


def format_surrogate(mention: str, kind: str, surrogate: str) -> str:
    """Format the surrogate to match the original mention."""
    return _ENTITY_HANDLERS[kind].write(mention, surrogate)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


@cache
def _get_replacement_alphabet(character: str) -> str:
    """Return letters or digits of the same script and case, or the character itself if it is not alphanumeric."""
    if not character.isalnum():
        return character
    block_start = ord(character) & ~0x7F
    char_class = unicodedata.category(character), detect_script(character)
    candidates = map(chr, range(block_start, block_start + 0x80))
    return "".join(
        char
        for char in candidates
        if (unicodedata.category(char), detect_script(char)) == char_class
    )


def _randomize_chars(value: str, random: Random, slack: int = 0) -> str:
    """Randomize characters, preserving the format. ``slack`` appends letters when a format has no unused values."""
    return "".join(
        random.choice(_get_replacement_alphabet(character))
        for character in value + "a" * slack
    )


def _generate_digits(value: str, random: Random, _slack: int) -> str:
    return _randomize_chars(value, random)


def _generate_phone(value: str, random: Random, _slack: int) -> str:
    """Generate a number in the same country. North American area codes and exchanges never start with 0 or 1."""
    prefix = _DIALLING_PREFIX.match(value)[0]
    lower_bounds = {0: 2, 3: 2} if prefix == "+1" else {0: 1}
    return prefix + "".join(
        str(random.randint(lower_bounds.get(i, 0), 9))
        for i in range(len(value) - len(prefix))
    )


def _generate_email(value: str, random: Random, slack: int) -> str:
    local, domain = value.rsplit("@", 1)
    return f"{_randomize_chars(local, random, slack)}@{_randomize_chars(domain.split('.')[0], random)}.example.org"


def _generate_card(value: str, random: Random, _slack: int) -> str:
    """Generate a card number with the same first digit (the card network) and Luhn validity as the original."""
    body = value[0] + _randomize_chars(value[1:-1], random)
    return f"{body}{(luhn_remainder(value) - luhn_remainder(f'{body}0')) % 10}"


def _generate_iban(value: str, random: Random, _slack: int) -> str:
    country = value[:2]
    account = _randomize_chars(value[4:], random)
    remainder = (
        int("".join(str(int(character, 36)) for character in f"{account}{country}00"))
        % 97
    )
    return f"{country}{98 - remainder:02}{account}"


def _generate_ipv4(value: str, random: Random, slack: int) -> str:
    octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(random.choice(range(256) if slack else octet_ranges[len(octet)]))
        for octet in value.split(".")
    )


def _generate_ipv6(_value: str, random: Random, _slack: int) -> str:
    return str(ipaddress.IPv6Address("2001:db8::") + random.getrandbits(96))


def _generate_mac(_value: str, random: Random, _slack: int) -> str:
    """Generate a locally administered MAC address, which cannot collide with a vendor-assigned one."""
    return f"02{random.getrandbits(40):010x}"


def _generate_secret(value: str, random: Random, slack: int) -> str:
    if all(character in string.hexdigits for character in value):
        random_hex = "".join(
            random.choices(string.hexdigits[:16], k=len(value) + slack)
        )
        return random_hex.upper() if value.isupper() else random_hex
    issuer_prefix = regex.match("AKIA|gh[pousr]_|", value)[0]
    return issuer_prefix + _randomize_chars(value[len(issuer_prefix) :], random, slack)


def _generate_address(value: str, random: Random, slack: int) -> str:
    """Generate a house number of the same length and replace each word of the street name, keeping the street type."""

    def replace_part(part: str) -> str:
        if part.isdigit():
            return str(
                random.randrange(10 ** (len(part) - 1), 10 ** (len(part) + slack))
            )
        if part[0].isdigit():
            return _format_ordinal(int(replace_part(part[:-2])))
        return generate_name(part, SURNAME, random, 2 * slack) or _randomize_chars(
            part, random, slack
        )

    *parts, street_type = value.split()
    return " ".join([*map(replace_part, parts), street_type])


def _format_ordinal(number: int) -> str:
    suffixes = {} if number // 10 % 10 == 1 else {1: "st", 2: "nd", 3: "rd"}
    return f"{number}{suffixes.get(number % 10, 'th')}"


def _normalize_address(text: str) -> str:
    """Return the house number and street name, followed by all other words (e.g. ``avenue``) as a single token."""
    type_words = regex.findall(r"\p{L}+", _ADDRESS_PART.sub("", text).lower())
    street_type = "".join(_STREET_ABBREVIATIONS.get(word, word) for word in type_words)
    return " ".join([*_ADDRESS_PART.findall(text), street_type]).lower()


def _normalize_phone(text: str) -> str:
    """Return the digits, with ``+`` and the country code if known. Assume ten unprefixed digits are North American."""
    digits = _extract_digits(text.replace("(0)", ""))
    if text.startswith("+"):
        return f"+{digits}"
    if len(digits) < _MIN_NATIONAL_DIGITS:
        return ""
    return digits if digits.startswith("0") else f"+1{digits[-_MIN_NATIONAL_DIGITS:]}"


def _normalize_card(text: str) -> str:
    """Return the card digits, or an empty string for a likely false positive.

    An unformatted number of non-standard length is usually a timestamp or an id, so it must start with a card network
    digit and pass the Luhn check.
    """
    digits = _extract_digits(text)
    has_card_format = len(digits) == _STANDARD_CARD_DIGITS or digits != text
    return (
        digits
        if has_card_format or digits[0] in "23456" and not luhn_remainder(digits)
        else ""
    )


def _normalize_ipv6(text: str) -> str:
    try:
        return str(ipaddress.IPv6Address(text))
    except ValueError:
        return ""


def _match_layout(mention: str, surrogate: str) -> str:
    """Replace the mention's trailing alphanumeric characters with the surrogate, preserving separators."""
    remaining = list(surrogate)
    return "".join(
        [
            remaining.pop() if remaining and char.isalnum() else char
            for char in mention[::-1]
        ][::-1]
    )


def _format_phone(mention: str, surrogate: str) -> str:
    return _match_layout(mention, surrogate[_DIALLING_PREFIX.match(surrogate).end() :])


def _match_case(mention: str, surrogate: str) -> str:
    return (
        surrogate.upper()
        if mention.isupper()
        else surrogate.capitalize() if mention[0].isupper() else surrogate
    )


def _format_mac(mention: str, surrogate: str) -> str:
    return _match_layout(mention, surrogate.upper() if mention.isupper() else surrogate)


def _format_address(mention: str, surrogate: str) -> str:
    """Substitute the surrogate's house number and street name, keeping the mention's street type as written."""
    parts = iter(surrogate.split())
    return _ADDRESS_PART.sub(lambda _: next(parts).capitalize(), mention)


def _format_unchanged(_mention: str, surrogate: str) -> str:
    return surrogate


class _EntityHandler(NamedTuple):
    value: Callable[[str], str]
    invent: Callable[[str, Random, int], str]
    write: Callable[[str, str], str]


_ENTITY_HANDLERS = {
    "secret": _EntityHandler(str, _generate_secret, _format_unchanged),
    "email": _EntityHandler(str.lower, _generate_email, _match_case),
    "iban": _EntityHandler(
        lambda text: text.replace(" ", ""), _generate_iban, _match_layout
    ),
    "ipv4": _EntityHandler(
        lambda text: ".".join(str(int(octet)) for octet in text.split(".")),
        _generate_ipv4,
        _format_unchanged,
    ),
    "ipv6": _EntityHandler(_normalize_ipv6, _generate_ipv6, _match_case),
    "mac": _EntityHandler(
        lambda text: text.replace(":", "").lower(), _generate_mac, _format_mac
    ),
    "ssn": _EntityHandler(_extract_digits, _generate_digits, _match_layout),
    "phone": _EntityHandler(_normalize_phone, _generate_phone, _format_phone),
    "card": _EntityHandler(_normalize_card, _generate_card, _match_layout),
    "address": _EntityHandler(_normalize_address, _generate_address, _format_address),
    "name": _EntityHandler(str.lower, _randomize_chars, _match_case),
}
