"""Synthetic PII training examples for unlabeled corpora.

Synthetic entities and hard negatives (non-PII look-alikes) are inserted among words from the corpus,
so the model learns boundaries against the corpus's own vocabulary without seeing real PII.

In a template, [[...]] marks the entity, {a|b} a random choice, and <...> a placeholder filled in by
`_fill_template`.
"""

import random
import re
import string
from collections.abc import Sequence

from rowferry.llm.pii_patterns import Span, passes_luhn

_MONTHS = "January February March April May June July August September October November December"
_DATE_TEMPLATE = (
    "{<day>/<month>/<year>|<day>.<month>.<year>|<year>-<month>-<day>"
    "|<day> <Month> <year>|<Month> <day>, <year>}"
)
_LOGIN_TEMPLATE = "<login>{||.<login>|_<login>|.<d2>|<d2>|+<login>|-<login>}"
_HOST_TEMPLATE = "{|||<login>.|mail<d1>.}<login>.{com|org|net|edu|de|fr|es|co.uk}"

_ENTITY_TEMPLATES = {
    "email": (
        f"{{|||Email: |write to |mailto:}}[[{_LOGIN_TEMPLATE}@{_HOST_TEMPLATE}]]",
        f"{{||Contact: }}[[{_LOGIN_TEMPLATE}{{ [at] |[at]| (at) |(at)}}{_HOST_TEMPLATE}]]",
        "[[<login> {[at]|(at)} <login> {[dot]|(dot)} {com|org|net}]]",
    ),
    "ip": (
        "{|||IP |from }[[<octet>.<octet>.<octet>.<octet>]]",
        "{||IP }[[2001:db8:<x4>:{:<x4>|<x4>:<x4>:<x2>:<x2>:<x4>}]]",
    ),
    "card": ("{|||card |Visa }[[{<card>|<card4>}]]",),
    # Card-like numbers should be redacted even if they fail the Luhn check.
    "account": ("{|||account |card }[[{<not_card>|<not_card4>}]]",),
    "phone": (
        "{|||Tel: |call }[[+{1|44|49|33} {(<n3>) <d3>-<d4>|<n3> <d3> <d4>|<n2> <d4> <d4>}]]",
        "{|||Phone: |call }[[{(<n3>) <d3>-<d4>|<n3>-<d3>-<d4>|<n3>.<d3>.<d4>|+<n2><d9>}]]",
    ),
    "ssn": ("{||SSN |SSN: |social security number }[[<n3>-<d2>-<d4>]]",),
    "iban": (
        "{||IBAN |IBAN: }[[{DE|FR|ES|NL|IT}<d2>{ <d4> <d4> <d4> <d4> <d2>|<d9><d9>}]]",
    ),
    "birth_date": (
        f"{{born|born on|Born on|DOB|DOB:|date of birth:|birthday}} [[{_DATE_TEMPLATE}]]",
    ),
    "address": (
        "{||at |Address: }[[{<n1>|<n2>|<n3>|<n4>} <Word> {||<Word> }"
        "{Street|Road|Avenue|Lane|Drive}]]",
    ),
    "name": (
        "{Mr|Mrs|Ms|Dr|Prof|Sra}{.|.|} [[<Word>{| <Word>| <Word>}]] {<word>|<word>|\n}",
        "{Herr|Frau|Mme|Name:|my name is|Dear} [[<Word>{| <Word>| <Word>}]]{| <word>| <word>|,|.}",
    ),
}

_HARD_NEGATIVE_TEMPLATES = (
    "{|in |since |Copyright }<year>{||-<year>}",
    f"{{||on |updated on |Date: |published }}{_DATE_TEMPLATE}",
    "{Version |version |v|<Word> |<WORD>-<WORD> }<n1>{|.<d1>|.<d1>.<d2>}",
    "{$|EUR |}{<n1>|<n2>|<n3>}{|.<d2>|,<d3>|%| km}",
    "{<n1>|<n2>|<n3>|<n4>} {<Word>|<word>} {<Word>|<word>|<Word> <Word>}",
    "<d2>:<d2>{|:<d2>}",
    "{||order |#}{<n6>|<n9>|<n4><d9>x}",
    "{{order|tracking|build} <not_card>|ISBN 978-<d1>-<d4>-<d4>-<d1>}",
    "{<octet>.<octet>.<octet>|<octet>.<n1><d3>.<octet>.<octet>"
    "|{3|5|9}<d2>.<octet>.<octet>.{4|8}<d2>}",
    '{token = "<x8><x8><x8><x8><x8>"|commit <x8>|<x8>-<x4>-<x4>-<x4>-<x8>|<WORD><d2><WORD><d1>}',
    "{@<login>|<n2> @ <n1>.<d2>|https://<login>.com/<login>/<n4>|<login><n2>}",
    "{Dear|name|Name} {Customer|Sir|All|Team|Server}",
)

_CHOICE = re.compile(r"\{([^{}]*)\}")
_FILLER = re.compile(r"<([A-Za-z_]+)(\d?)>")


def plant_entities(words: Sequence[str], variant: int) -> tuple[str, list[Span]]:
    """Insert an entity and a hard negative among `words`; return the text and the entity's span."""
    rng = random.Random(f"{variant} {words}")
    kind = rng.choice(list(_ENTITY_TEMPLATES))
    vocabulary = [
        cleaned for word in words if len(cleaned := re.sub(r"[\W\d_]", "", word)) > 1
    ] or ["word"]
    parts = [re.sub(r"[\[\]]", "", word) for word in words]
    for template in (
        rng.choice(_ENTITY_TEMPLATES[kind]),
        rng.choice(_HARD_NEGATIVE_TEMPLATES),
    ):
        punctuated = (
            rng.choice(["%s"] * 6 + ["%s.", "%s,", "(%s)", "\n%s", "%s\n"]) % template
        )
        parts.insert(
            rng.randint(0, len(parts)), _fill_template(punctuated, vocabulary, rng)
        )
    prefix, entity, suffix = re.fullmatch(
        r"(?s)(.*?)\[\[(.*)\]\](.*)", " ".join(parts)
    ).groups()
    return prefix + entity + suffix, [
        Span(kind, len(prefix), len(prefix) + len(entity))
    ]


def _fill_template(template: str, vocabulary: Sequence[str], rng: random.Random) -> str:
    def generate_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def generate_card_number(luhn_valid: bool, group_size: int) -> str:
        payload = rng.choice("3456") + generate_string(string.digits, 14)
        digits = payload + rng.choice(
            [d for d in string.digits if passes_luhn(payload + d) == luhn_valid]
        )
        return rng.choice(" -").join(re.findall(f".{{{group_size or 16}}}", digits))

    generators = {
        "d": lambda length: generate_string(string.digits, length),
        "n": lambda length: str(rng.randrange(10 ** (length - 1), 10**length)),
        "x": lambda length: generate_string("0123456789abcdef", length),
        "card": lambda group_size: generate_card_number(True, group_size),
        "not_card": lambda group_size: generate_card_number(False, group_size),
        "octet": lambda _: str(rng.randrange(256)),
        "day": lambda _: f"{rng.randint(1, 28):0{rng.choice('122')}}",
        "month": lambda _: f"{rng.randint(1, 12):02}",
        "Month": lambda _: rng.choice(_MONTHS.split()),
        "year": lambda _: str(rng.randint(1930, 2030)),
        "login": lambda _: generate_string(string.ascii_lowercase, rng.randint(1, 9)),
        "word": lambda _: rng.choice(vocabulary).lower(),
        "Word": lambda _: rng.choice(vocabulary).capitalize(),
        "WORD": lambda _: generate_string(string.ascii_uppercase, rng.randint(2, 5)),
    }
    while _CHOICE.search(template):
        template = _CHOICE.sub(lambda match: rng.choice(match[1].split("|")), template)
    return _FILLER.sub(lambda match: generators[match[1]](int(match[2] or 0)), template)
