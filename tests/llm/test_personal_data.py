"""Personal data against plain regular expressions, and the open places that the trees add. All contact details are made up."""

import random
import re

from quarry.llm import personal_data
from quarry.llm.personal_data import KINDS

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": all(int(p or 0) <= 255 for p in value.split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text or "") if valid(kind, m[0]))


def found_in(spark, texts):
    rows = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {r["doc_id"]: ([tuple(s) for s in r["base"]], [tuple(s) for s in r["spans"]]) for r in rows}


def test_base_spans_equal_plain_expressions_and_added_ones_overlap_none(spark):
    rng = random.Random(7)
    parts = ["1", "22", "345", "6789", "4111 1111 1111 1111", "10.0.0.7", "+49 30 1234567", "555 123 4567", "a", "é𝄞", "jo", "x.org", "@", "@", ".", ".", "-", " ",
             " ", "+", "(", ")", "_", "%", " (at) ", "(dot)", "jo@x.org", "mail ", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", "".join(f"{rng.choice(parts)}10.0.{i % 300}.1 " for i in range(700))]
    found = found_in(spark, texts)
    for i, text in enumerate(texts):
        base, spans = found[i]
        assert base == plain_spans(text), text
        added = set(spans) - set(base)
        assert set(base) <= set(spans) and not any(s < f and b < e for s, _, e in added for b, _, f in base), text
    assert sum(len(s) - len(b) for b, s in found.values()) > 0


def test_numbers_without_a_country_code_are_added_where_they_are_common(spark):
    """The exact addresses and the numbers with a country code are the examples to learn from."""
    rng = random.Random(8)
    number = lambda: f"{rng.randint(200, 999)} {rng.randint(100, 999)} {rng.randint(1000, 9999)}"
    texts, wanted = [], {}
    for i in range(600):
        own = number()
        day = f"{rng.randint(1990, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"
        texts.append(f"born {day}, call +1 {own} or write to al{i}@example.org" if i % 4 == 0 else f"please call {own} soon, order {day}, or write to jo{i % 7}x (at) example.org")
        if i % 4:
            wanted[i] = {own, f"jo{i % 7}x (at) example.org"}
    found = found_in(spark, texts)
    added = {i: {texts[i][s:e] for s, _, e in set(spans) - set(base)} for i, (base, spans) in found.items()}
    assert {i: a for i, a in added.items() if a} == wanted
