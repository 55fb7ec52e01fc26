"""Synthetic sentences with labelled PII, used to train the default tagger. None of the values are real.

Template placeholders: ``#`` is a digit, ``%`` an integer from 0 to 255, ``&`` four hex digits, ``~`` a random
pseudo-word and ``^`` a capitalised pseudo-word.
"""

import random
import re

from clickrank.llm.pii_patterns import extract_digits, iban_remainder, luhn_remainder

LabelledText = tuple[str, list[tuple[str, int, int]]]

_CARD_FORMATS = (
    "4###############",
    "#### #### #### ####",
    "5###-####-####-####",
    "3### ###### #####",
    "#" * 16,
)

# Maps each kind to its value templates and the prefixes that may precede a value.
_ENTITY_TEMPLATES = {
    "email": (
        (
            "~@~.com",
            "~.~@~.org",
            "~.##@~#.~.net",
            "^_~@~.de",
            "~é@~.fr",
            "~ü.##@~#.~.com",
        ),
        ("", "", "mail"),
    ),
    "ip": (
        ("%.%.%.%", "%.%.%.%", "2001:&:&::&", "2001:&:&:&:&:&:&:&"),
        ("", "", "host", "from"),
    ),
    "card": (_CARD_FORMATS, ("", "", "card")),
    "phone": (
        (
            "+# (###) ###-####",
            "+## ## #### ####",
            "+###########",
            "+## ### #######",
            "(###) ###-####",
            "###-###-####",
        ),
        ("", "", "call", "Phone:", "Tel."),
    ),
    "ssn": (("###-##-####",), ("", "SSN", "SSN:")),
    "iban": (
        (
            "DE00 #### #### #### #### ##",
            "GB00BANK##############",
            "NL00 BANK #### #### ##",
        ),
        ("", "IBAN"),
    ),
    "address": (
        tuple(
            f"{house} {road}"
            for house in ("# ^", "## ^", "### ^ ^", "#### ^")
            for road in ("Street", "Road", "Avenue", "Lane")
        ),
        ("", "at", "Address:"),
    ),
    "name": (
        ("^ ^", "^ ^", "^", "^ ^ ^", "^ ^-^"),
        (
            "Mr",
            "Mr.",
            "Mrs.",
            "Ms.",
            "Dr",
            "Dr.",
            "Prof.",
            "Mme",
            "Sra.",
            "Dear",
            "Name:",
            "name is",
        ),
    ),
}
KINDS = tuple(_ENTITY_TEMPLATES)

# Templates for non-PII values that resemble PII.
_HARD_NEGATIVES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "######",
        "##########",
        "## ## ##",
        "#### ####",
        "### ### ###",
        "#,###,###",
        "(##)",
    ),
    *(
        "Version #.#",
        "version #.##.#",
        "CC BY-NC #.#",
        "$##.##",
        "####-##-##",
        "##/##/####",
        "##:##:##",
        "####-####",
    ),
    *(
        "## ^ ####",
        "^ ##, ####",
        "## ^ ^",
        "^ ###",
        "^ ^ ^, ~ #",
        "9##.%.3##.%",
        "#.#.#.#.#",
        "###-#-##-######-#",
    ),
    *(
        '"&&&&&&&&&&"',
        "&&-&-&-&-&&&",
        "~#",
        "~##~",
        "^#",
        "@~",
        "~@~",
        "~_##",
        "https://~.com/~/####",
    ),
    *("AB##CD##EF", "ABCDEF#GHIJK##"),
    *(
        "Dear ~ ^",
        "Dear. ^",
        "Dear, ^",
        "name. ^",
        "name of ^",
        "Name ~ ^",
        "name, ^",
        "Name. ^",
    ),
)
_COMMON_WORDS = (
    "the",
    "of",
    "and",
    "to",
    "in",
    "is",
    "at",
    "for",
    "from",
    "a",
    "de",
    "la",
    "und",
)
_SYLLABLES = tuple(
    consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
)


def generate_labelled_sentences(count: int, seed: int = 0) -> list[LabelledText]:
    """Generate sentences mixing filler text, PII and hard negatives, with ``(kind, start, end)`` labels for the PII."""
    rng = random.Random(seed)
    return [_generate_sentence(rng) for _ in range(count)]


def _generate_sentence(rng: random.Random) -> LabelledText:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        text += _generate_filler_text(rng)
        if rng.random() < 0.55:
            kind = rng.choice(KINDS)
            templates, prefixes = _ENTITY_TEMPLATES[kind]
            text += f"{rng.choice(prefixes)} ".lstrip()
            value = _with_check_digits(kind, _fill_template(rng.choice(templates), rng))
            spans.append((kind, len(text), len(text) + len(value)))
        elif rng.random() < 0.2:
            value = _with_luhn_remainder(
                _fill_template(rng.choice(_CARD_FORMATS), rng), rng.randint(1, 9)
            )
        else:
            value = _fill_template(rng.choice(_HARD_NEGATIVES), rng)
        text += value + rng.choice((" ", " ", " ", " ", ", ", ". ", "! "))
    return (text + _generate_filler_text(rng)).rstrip(), spans


def _generate_filler_text(rng: random.Random) -> str:
    templates = rng.choices(
        ("~", "~", "~", "~,", "~. ^", "^ ~", *rng.sample(_COMMON_WORDS, 4)),
        k=rng.randint(0, 3),
    )
    return "".join(f"{_fill_template(template, rng)} " for template in templates)


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    generators = {
        "#": lambda: str(rng.randrange(10)),
        "%": lambda: str(rng.randrange(256)),
        "&": lambda: f"{rng.randrange(1 << 16):04x}",
        "~": generate_word,
        "^": lambda: generate_word().capitalize(),
    }
    return re.sub("[#%&~^]", lambda match: generators[match[0]](), template)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return _with_luhn_remainder(value, 0) if kind == "card" else value


def _with_luhn_remainder(number: str, remainder: int) -> str:
    return number[:-1] + str(
        (remainder - luhn_remainder(extract_digits(number[:-1]) + "0")) % 10
    )
