"""Synthetic sentences with labelled PII spans, used to train a tagger when no annotated data is available.

All values are randomly generated; none come from real people.
"""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from railcast.llm.pii_features import WORD_CLASSES
from railcast.llm.pii_patterns import Span

# Template syntax: # is a digit, {name} is drawn from WORD_CLASSES or _VALUE_GENERATORS, and <...> marks the span.
_DATE_TEMPLATES = [
    "{day}.{m}.{year}",
    "{m}/{day}/{year}",
    "{year}-{m}-{day}",
    "{day} {month} {year}",
    "{month} {day}, {year}",
]
PII_TEMPLATES = {
    "mailbox": [
        "<{w}@{w}.{w}>",
        "<{w}.{w}@{w}.{w}>",
        "<{w}.##@{w}#.{w}.{w}>",
        "<{w} @ {w}.{w}>",
        "<{w} at {w} dot {w}>",
        "<{w}.{w} at {w} dot {w}>",
        "<{w} dot {w} at {w} dot {w}>",
        "<{w} AT {w} DOT {w}>",
        "<{w} [at] {w} [dot] {w}>",
        "<{w}.{w} [at] {w} [dot] {w}>",
        "<{w} (at) {w} (dot) {w}>",
        "<{w}(at){w}.{w}>",
        "<{w}[at]{w}.{w}>",
    ],
    "host": [
        "<{byte}.{byte}.{byte}.{byte}>",
        "<{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}>",
        "<2###:{hex}:{hex}::{hex}:{hex}:{hex}>",
    ],
    "account": [
        "<################>",
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "<####.####.####.####>",
        "<#### ###### #####>",
        "<{A}{A}## #### #### #### #### ##>",
        "<{A}{A}## {A}{A}{A}{A} #### #### #### ##>",
        "{account}{is} <#### #### #### ####>",
        "{account}{is} <{A}{A}## #### #### #### #### ##>",
        "{account}{is} <{A}{A}####################>",
        "{account}{is} <##########>",
    ],
    "telephone": [
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "<0# ## ## ## ##>",
        "<+# (###) ###-####>",
        "<+## ## #### ####>",
        "{telephone}{is} <(###) ###-####>",
        "{telephone}{is} <###-###-####>",
        "{telephone}{is} <###-####>",
        "{telephone}{is} <0## #######>",
        "{telephone}{is} <0## #### ####>",
        "{telephone}{is} <### ### ###>",
        "{telephone}{is} <##########>",
    ],
    "identity": [
        "<###-##-####>",
        "{identity}{is} <###-##-####>",
        "{identity}{is} <#########>",
        "{identity}{is} <{A}########>",
        "{identity}{is} <########{A}>",
    ],
    "birthdate": [
        f"{{birth}}{connector} <{date}>"
        for date in _DATE_TEMPLATES
        for connector in ("{is}", " on")
    ],
    "person": [
        "<{title} {W}>",
        "<{title}. {W}>",
        "<{title} {W} {W}>",
        "<{title}. {W} {W}>",
        "<{title}. {A}. {W}>",
    ],
    "address": [
        "<{n} {W} {street_after}>",
        "<{n} {W} {W} {street_after}>",
        "<{W} Straße {n}>",
        "<{n} {street_before} {W}>",
        "<{n} {street_before} de la {W}>",
        "<{street_before} {W} {n}>",
    ],
}

# Hard negatives: text that resembles PII but is not.
NEGATIVE_TEMPLATES = [
    *_DATE_TEMPLATES,
    *(f"{{impersonal}}{{is}} {date}" for date in _DATE_TEMPLATES),
    "{n}",
    "{n} {W}",
    "{n} {W} {W}",
    "{W} {n}",
    "{W} {W}, {W} #.#",
    "{A}{A} {A}{A}-{A}{A} #.#",
    "{year}",
    "{year}-{year}",
    "({year})",
    "##:##",
    "##:##:##",
    "{n}.##",
    "{n},###,###",
    "{n}%",
    "{n}, {n}, {n}",
    "{n} {n} {n} {n} {n} {n}",
    "######",
    "#########",
    "##########",
    "#############",
    "######################",
    "#.################",
    "#.{day}.#",
    "9##.{byte}.3##.{byte}",
    "{byte}.{byte}.{byte}.7##",
    "{byte}.4##.{byte}.{byte}",
    "{impersonal} #.#",
    "{impersonal} {n}",
    "{impersonal}{is} ##########",
    "{impersonal}{is} ################",
    "{impersonal}{is} ###-#-##-######-#",
    '{w} = "{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}"',
    "{hex}{hex}-{hex}-{hex}-{hex}-{hex}{hex}{hex}",
    "{A}{A}{A}{A}{A}#{A}{A}##{A}{A}{A}#{A}{A}{A}#{A}{A}",
    "{w}#",
    "@{w}",
    "{w} @ {n}",
    "{w} dot {w}",
    "at {w} {w} dot {w}",
    "{title} {w}",
    "{telephone} {n}",
    "{account} {n}",
]

_VALUE_GENERATORS = {
    "w": lambda rng: "".join(rng.choices(ascii_lowercase, k=rng.randint(1, 12))),
    "W": lambda rng: rng.choice(ascii_uppercase) + _VALUE_GENERATORS["w"](rng),
    "A": lambda rng: rng.choice(ascii_uppercase),
    "n": lambda rng: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
    "byte": lambda rng: str(rng.randrange(rng.choice([10, 100, 256]))),
    "hex": lambda rng: f"{rng.randrange(rng.choice([1 << 12, 1 << 16, 1 << 16])):x}",
    "day": lambda rng: f"{rng.randint(1, 31):0{rng.randint(1, 2)}}",
    "m": lambda rng: f"{rng.randint(1, 12):02}",
    "year": lambda rng: str(rng.randint(1930, 2030)),
    "is": lambda rng: rng.choice(
        ["", "", ":", ":", " is", " number", " no.", " me at", " me on"]
    ),
}
_PREFIX_TEMPLATES = [
    "",
    "{w} ",
    "{w} {w} ",
    "{w} {w} ",
    "{W} ",
    "{w}, ",
    "{w}. ",
    "{w}: ",
    "{w} at ",
    "{w} (",
    "| ",
    "{A}{A}!! ",
]
_SUFFIX_TEMPLATES = [
    "",
    " {w}",
    " {w} {w}",
    " {w} {w}",
    ".",
    ". {W}",
    ", {w}",
    " at {w}",
    ") {w}",
    " |",
    "!! {A}{A}",
    "** {w}",
]
_PLACEHOLDER_PATTERN = re.compile(r"#|\{(\w+)\}")
_SPAN_MARKER_PATTERN = re.compile("<([^>]*)>")


def generate_examples(count: int, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` short texts with their spans. Each has one or two items, about a third of them negatives."""
    rng = random.Random(seed)
    examples = []
    for _ in range(count):
        text = _render_template(rng.choice(_PREFIX_TEMPLATES), rng)
        spans = []
        for separator in rng.choices([[""], ["", " "], ["", ", "]], [10, 1, 1])[0]:
            kind = rng.choice(list(PII_TEMPLATES))
            item = separator + _render_template(
                rng.choice(
                    NEGATIVE_TEMPLATES if rng.random() < 1 / 3 else PII_TEMPLATES[kind]
                ),
                rng,
            )
            if match := _SPAN_MARKER_PATTERN.search(item):
                spans.append(
                    (
                        len(text) + match.start(),
                        len(text) + match.start() + len(match[1]),
                        kind,
                    )
                )
            text += _SPAN_MARKER_PATTERN.sub(r"\1", item)
        examples.append(
            (text + _render_template(rng.choice(_SUFFIX_TEMPLATES), rng), spans)
        )
    return examples


def _render_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        name = match[1]
        if not name:
            return str(rng.randrange(10))
        return (
            _VALUE_GENERATORS[name](rng)
            if name in _VALUE_GENERATORS
            else rng.choice(WORD_CLASSES[name])
        )

    return _PLACEHOLDER_PATTERN.sub(fill_placeholder, template)
