"""Candidate spans of personal data, and the weak labelers that vote on them.

Candidates come from loose patterns, in a task. Each labeler is a column expression on a candidate's `kind`, its
`value`, the lower-cased text `before` and `after` it, and whether it passed its kind's strict check (`is_base`).
"""

import re
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 32


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in value.split("."))
    )


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (
        13 <= len(digits) <= 19
        and (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0
    )


class _Detector(NamedTuple):
    """Captures candidates in group 1 of `pattern`. `hint` is a prefilter regex, and `check` is the strict validator."""

    kind: str
    hint: str
    pattern: str
    check: Callable[[str], bool] = lambda _: False
    min_length: int = 1


_AT = r" ?[(\[]at[)\]] ?"
_DOT = r" ?[(\[]dot[)\]] ?"

# Every pattern runs in linear time: after a failed match, the rest of that character run is skipped, not retried.
_DETECTORS = (
    _Detector(
        "email",
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
        bool,
    ),
    _Detector(
        "ip", "[0-9]", r"([0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3})", _is_ip_address
    ),
    _Detector(
        "card", "[0-9]", r"([0-9](?:[ -]?[0-9])++)", _is_card_number, min_length=12
    ),
    _Detector(
        "phone",
        "[0-9]",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
    _Detector(
        "email",
        r"at[)\]]",
        rf"([\w.%+-]++{_AT}[\w-]++(?:(?:\.|{_DOT})[\w-]++)++)|[\w.%+-]++",
    ),
    _Detector(
        "phone",
        "[0-9]{4}",
        r"(?<![\w+.-])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})\b",
    ),
    _Detector(
        "national_id", "-[0-9]{2}-", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"
    ),
    _Detector(
        "secret",
        "[0-9][A-Za-z]",
        r"(?a)(?<![\w-])(?=[\w-]{20})(?=[\w-]*[0-9][A-Za-z])([\w-]++)",
    ),
    _Detector("person", "", r"([A-Z](?<!\w.)[a-zà-ÿ]++(?: [A-Z][a-zà-ÿ]++\b)++)"),
)

PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in _DETECTORS))
BASE_PII_KINDS = PII_KINDS[:4]

# Typical format of each kind. Secrets and names have none, since they look like checksums and titles respectively.
_FORMAT_PATTERNS = {
    "email": r"^[\w%+-][\w.%+-]{0,63} ?(@|[(\[]at[)\]]).{1,250}[. )\]][A-Za-z]{2,24}$",
    "ip": r"^((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.|$)){4}$",
    "card": r"^(\d{15,16}|\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}([ -])\d{6}\3\d{5})$",
    "phone": r"^[+(]?(\d[ ().-]{0,2}){9,15}$",
    "national_id": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$",
}

# Gazetteers: top-level domains, dialling codes, card issuer ranges, access key prefixes and given names.
_TOP_LEVEL_DOMAINS = "com org net edu gov info io eu us uk de fr es it nl ch at be ca au br mx in jp cn ru"
_DIALLING_CODES = "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 64 65 81 82 86 90 91"
_CARD_ISSUER_PREFIXES = "2[2-7] 3[4-8] 4 5[1-5] 6011 62 65"
_KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ glpat- hf_ sk- sk_live_ xoxb- xoxp-"
_GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Andreas Anna Antonio Barbara Carlos Carmen Catherine Claire Daniel David Elena Elizabeth
    Emily Emma Fatima Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer John José Juan Julia Klaus Laura
    Linda Luis Manuel Maria María Marie Mary Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Pedro Peter
    Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
"""

# Context keywords that indicate each kind, and keywords that indicate non-PII, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "mail email contact write kontakt courriel correo",
    "ip": "ip address host server client login adresse dirección",
    "card": "card visa mastercard amex payment karte kreditkarte carte tarjeta",
    "phone": "phone tel call mobile fax telefon handy téléphone portable teléfono móvil",
    "national_id": "ssn security taxpayer",
    "secret": "token key secret password bearer passwort schlüssel clé clave contraseña",
    "person": "mr mrs ms dr prof dear name signed herr frau monsieur madame señor señora",
}
_NEGATIVE_CONTEXT_KEYWORDS = """
    version release build section chapter order invoice serial tracking isbn doi commit checksum hash md5 sha1 sha256
    bestellung rechnung commande facture pedido factura
"""
_SURNAME_STOPWORDS = "Avenue Bank Center City Company Foundation Inc License Ltd Park Road School Street University"


def find_candidates(text: str) -> Iterator[tuple[str, int, int, bool, str, str, str]]:
    """Yield `(kind, start, end, is_base, value, before, after)` for each candidate. Offsets are in code points."""
    hint_matches = {
        hint: re.search(hint, text)
        for hint in {detector.hint for detector in _DETECTORS}
    }
    for detector in _DETECTORS:
        for match in (
            re.finditer(detector.pattern, text) if hint_matches[detector.hint] else ()
        ):
            start, end = match.span(1)
            if end - start >= detector.min_length:
                before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + CONTEXT_CHARACTERS]
                yield detector.kind, start, end, detector.check(match[1]), match[
                    1
                ], before.lower(), after.lower()


def build_labelers() -> dict[str, Column]:
    """Each labeler's vote: 1 for personal data, -1 against, 0 to abstain."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    gazetteers = {
        "email": f"(?i)[. )\\]]{_any_word_pattern(_TOP_LEVEL_DOMAINS)}$",
        "phone": f"^\\+{_any_word_pattern(_DIALLING_CODES)}",
        "card": f"^{_any_word_pattern(_CARD_ISSUER_PREFIXES)}[0-9 -]{{12,18}}$",
        "secret": f"^{_any_word_pattern(_KEY_PREFIXES)}",
        "person": f"(^| ){_any_word_pattern(_GIVEN_NAMES)} ",
    }
    matches_format = _matches_by_kind(value, _FORMAT_PATTERNS)
    has_keyword = _matches_by_kind(
        before,
        {kind: _whole_word_pattern(words) for kind, words in _CONTEXT_KEYWORDS.items()},
    )
    is_placeholder = F.regexp_replace(value, "[^0-9A-Za-z]", "").rlike(
        r"^(.)\1*+$|123456789"
    )
    is_fragment = before.rlike(r"([\p{L}\d]|\d[.,])\z") | after.rlike(
        r"^([\p{L}\d]|[.,]\d)"
    )
    return {
        # Failed validation is not a negative vote: a mistyped number can still identify its owner.
        "strict_regex": _vote(yes=F.col("is_base")),
        "layout_regex": _vote(
            yes=matches_format & ~is_placeholder, no=~matches_format | is_placeholder
        ),
        "gazetteer": _vote(
            yes=_matches_by_kind(value, gazetteers),
            no=value.rlike(_whole_word_pattern(_SURNAME_STOPWORDS)),
        ),
        "context_cue": _vote(yes=has_keyword),
        "context_counter_cue": _vote(
            no=before.rlike(_whole_word_pattern(_NEGATIVE_CONTEXT_KEYWORDS))
        ),
        "context_boundary": _vote(
            no=is_fragment & F.col("kind").isin("ip", "card", "phone")
        ),
    }


def _vote(yes: Column | None = None, no: Column | None = None) -> Column:
    always_false = F.lit(False)
    return (
        F.when(always_false if no is None else no, -1)
        .when(always_false if yes is None else yes, 1)
        .otherwise(0)
    )


def _matches_by_kind(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return whether `text` matches the pattern for the candidate's kind, or null if that kind has no pattern."""
    return F.coalesce(
        *[
            F.when(F.col("kind") == kind, text.rlike(pattern))
            for kind, pattern in patterns.items()
        ]
    )


def _any_word_pattern(words: str) -> str:
    return f"({'|'.join(words.split())})"


def _whole_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}}){_any_word_pattern(words)}(?!\p{{L}})"
