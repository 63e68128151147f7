"""Synthetic training data for the PII tagger: labelled lines generated from templates.

All names, numbers, addresses and credentials are randomly generated and do not come from real people. If you
have your own labelled text, add it to this dataset or use it instead.
"""

import random
import re
import string
from collections.abc import Iterator

from matinee.llm.kernels.crf import GIVEN_NAMES

_ALPHABETS = {
    "9": string.digits,
    "F": string.hexdigits[:16],
    "B": string.ascii_uppercase + "234567",
    "Z": string.ascii_letters + string.digits,
}

# Value templates and context prefixes for each PII kind. In a template, <9*4> is four characters from
# alphabet "9", <n> is a number below 256, and <w>, <W> and <U> are words in lower, title and upper case.
# <G> is a common given name.
_PII_TEMPLATES = {
    "email": (
        (
            "<w>@<w>.com",
            "<w>.<w>@<w>.org",
            "<w>.<n>@<w><9*1>.<w>.net",
            "<W>_<w><n>@<w>.de",
            "<w> [at] <w> [dot] com",
        ),
        ("", "", "write to ", "Email: ", "contact "),
    ),
    "phone": (
        (
            *(
                "(<9*3>) <9*3>-<9*4>",
                "<9*3>-<9*3>-<9*4>",
                "<9*3>.<9*3>.<9*4>",
                "+<9*1> (<9*3>) <9*3>-<9*4>",
            ),
            *(
                "+<9*2> <9*2> <9*4> <9*4>",
                "1-<9*3>-<9*3>-<9*4>",
                "0<9*2> <9*4> <9*4>",
                "0<9*3>/<9*7>",
            ),
        ),
        ("", "", "", "call ", "Tel: ", "phone ", "fax: "),
    ),
    "ip": (("<n>.<n>.<n>.<n>",), ("", "", "from ", "IP ", "host: ")),
    "card": (
        (
            "<9*16>",
            "<9*4> <9*4> <9*4> <9*4>",
            "<9*4>-<9*4>-<9*4>-<9*4>",
            "<9*4> <9*6> <9*5>",
        ),
        ("card ", "card number: ", "Visa ", "Mastercard "),
    ),
    "national_id": (("<9*3>-<9*2>-<9*4>",), ("", "SSN: ", "social security number ")),
    "secret": (
        ("<F*18>", "<F*32>", "<F*40>", "<Z*12>", "<Z*24>", "<w><9*3>", "<W><n>"),
        (
            "password=",
            "password: ",
            "passwd = ",
            'token = "',
            "token=",
            "api_key=",
            'secret: "',
            "Bearer ",
        ),
    ),
    "access_key": (("<B*9><9*1><B*10>", "<B*19><9*1>"), ("", "", "key ", "key_id=")),
    "name": (
        ("<W>", "<W> <W>", "<W> <W>", "<G>"),
        (
            "Mr. ",
            "Mrs. ",
            "Ms. ",
            "Dr. ",
            "Prof. ",
            "my name is ",
            "Name: ",
            "signed by ",
        ),
    ),
}
# A common given name followed by a surname counts as PII even without a prefix.
_FULL_NAME_TEMPLATES = (
    ("<G> <W>", "<G> <W>", "<G> <W>", "<G> <G> <W>", "<G> <W>-<W>"),
    ("", "", "", "", "to ", "by ", "Dear ", "Dr. "),
)
_LABELLED_TEMPLATES = (
    *_PII_TEMPLATES.items(),
    ("name", _PII_TEMPLATES["name"]),
    ("name", _FULL_NAME_TEMPLATES),
)
# Negative examples that resemble PII values or their prefixes.
_NEGATIVE_TEMPLATES = (
    *(
        "<9*4>-<9*2>-<9*2>",
        "<9*2>/<9*2>/<9*4>",
        "<9*2>.<9*2>.<9*4>",
        "<9*2>:<9*2>",
        "<9*4>-<9*4>",
        "(<9*4>)",
        "(<n>)",
    ),
    *(
        "version <9*1>.<9*1>",
        "<W> <9*1>.<9*1>.",
        "<n>.<n>.<n>",
        "v<9*1>.<9*1>.<n>",
        "$<n>.<9*2>",
        "<n>%",
        "+<n>",
    ),
    *(
        "<n>",
        "<9*1>",
        "<9*4>",
        "<9*4> <9*4>",
        "<9*6>",
        "<9*10>",
        "<9*13>",
        "<9*16>",
        "<n>,<9*3>",
        "<n>-<n>",
        "<n> <n>",
    ),
    *(
        "<W> <W>",
        "<W> <W> <W>",
        "is <W> <W>",
        "by <W> <W>",
        "<W>. <W> <W>",
        "<W>: <W> <W>",
        "<U> <U>",
        "<U>-<U>",
    ),
    *(
        "<w>=<w>",
        "<w> = <n>",
        '<w> = "<w>"',
        "<w>: <w>",
        "<w>=<F*18>",
        "commit <F*40>",
        "<F*32>",
        "<w><n>",
        "<U><n>",
    ),
    *("https://<w>.com/<w>", "<w>.<w>", "@<w>", "<w>_<w>", "<w>-<w>", "[<w>]", "(<w>)"),
    *(
        "<w><w><w>",
        "<U><U><U>",
        "<G> <w>",
        "<G>, <W>",
        "<G>. <W>",
        "Dear <W>",
        "<W>-<W>",
    ),
)
# Words from the templates and prefixes that are also common in ordinary text.
_COMMON_WORDS = "at dot com de to from by is my name call card phone number password token secret signed".split()


def _random_word(rng: random.Random) -> str:
    length = rng.choice((1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 10, 13))
    return "".join(rng.choices(string.ascii_lowercase + "éñü", k=length))


def _render_template(template: str, rng: random.Random) -> str:
    def render_placeholder(match: re.Match) -> str:
        code, count = match.groups()
        if count:
            return "".join(rng.choices(_ALPHABETS[code], k=int(count)))
        if code == "G":
            return rng.choice(GIVEN_NAMES)
        if code == "n":
            return str(rng.randrange(rng.choice((10, 100, 256, 256))))
        return {"w": str.lower, "W": str.title, "U": str.upper}[code](_random_word(rng))

    return re.sub(r"<(\w)(?:\*(\d+))?>", render_placeholder, template)


def _generate_hard_negative(rng: random.Random) -> str:
    """Generate a value that is only PII after its prefix, and randomize the letters of that prefix."""
    templates, prefixes = rng.choice(
        [options for options in _PII_TEMPLATES.values() if "" not in options[1]]
    )
    prefix = re.sub(
        "[a-z]", lambda _: rng.choice(string.ascii_lowercase), rng.choice(prefixes)
    )
    return re.sub(
        "[A-Z]", lambda _: rng.choice(string.ascii_uppercase), prefix
    ) + _render_template(rng.choice(templates), rng)


def _generate_filler(rng: random.Random) -> Iterator[str]:
    for _ in range(rng.randrange(5)):
        if (choice := rng.random()) < 0.25:
            yield _render_template(rng.choice(_NEGATIVE_TEMPLATES), rng)
        elif choice < 0.35:
            yield _generate_hard_negative(rng)
        elif choice < 0.45:
            yield from [rng.choice(_COMMON_WORDS)] * rng.choice((1, 1, 1, 6))
        elif choice < 0.47:
            yield from [_render_template("<W>", rng)[: rng.choice((1, 9))]] * 6
        else:
            suffix = rng.choice(
                (
                    "",
                    "",
                    "",
                    "",
                    ",",
                    ".",
                    rng.choice(string.punctuation) * rng.randint(1, 3),
                )
            )
            yield _render_template(
                rng.choice(("<w>", "<w>", "<w>", "<W>", "<U>")), rng
            ) + suffix


def generate_synthetic_examples(
    n_lines: int = 6000, seed: int = 42
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate lines of text with their PII spans as (kind, start, end). About a third contain no PII."""
    rng, examples = random.Random(seed), []
    for _ in range(n_lines):
        text, spans = "", []
        for kind, templates in rng.choices(_LABELLED_TEMPLATES, k=rng.randrange(3)):
            value, prefix = (
                _render_template(rng.choice(options), rng) for options in templates
            )
            text += (
                "".join(part + rng.choice("      \n") for part in _generate_filler(rng))
                + prefix
            )
            spans.append((kind, len(text), len(text + value)))
            text += value + (
                '" ' if prefix.endswith('"') else rng.choice((" ", " ", ", ", ". "))
            )
        examples.append(
            (
                text
                + " ".join(
                    [*_generate_filler(rng), *([] if spans else _generate_filler(rng))]
                ),
                spans,
            )
        )
    return examples
