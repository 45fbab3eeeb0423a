"""Text counts against a plain recount, and limits that follow their group."""

import random
from collections import Counter

from harvestcast.llm.quality import quality_rules, text_counts


def plain_counts(text):
    words = [w for w in text.encode().split()]
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(again))


def test_counts_match_a_plain_recount():
    rng = random.Random(2)
    for _ in range(400):
        text = "".join(rng.choices(["a ", "b ", "é", "#", "\n", "\t", "\x0b", "\u00a0", "cc ", "x\n", "😀"], k=rng.randrange(80)))
        assert text_counts(text.encode())[:5] == plain_counts(text), repr(text)
    assert text_counts(None) == text_counts(b" \n") == (0,) * 7
    assert text_counts(b"a b c a b c")[4] == 6


def test_limits_adapt_to_language_and_source(spark):
    """A source of tables full of bars is judged by its own habits, a prose source by its own."""
    rng = random.Random(4)

    def text(mark, every):
        return " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" + mark * (i % every == 0)
                        for i in range(120))

    rows = [(i, text("|", 3), "en", "tables") for i in range(300)]
    rows += [(1000 + i, text(".", 9), "en", "prose") for i in range(300)]
    rows += [(2000, text("|", 3), "en", "prose"), (2001, text("$$$", 1), None, None), (2002, None, "en", "prose"),
             (2003, "few words", "en", "prose"), (2004, "same three words " * 40, "en", "prose")]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, lang string, source string, kept boolean")
    out = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert len(out) == len(rows)
    assert all(out[i].kept for i in [*range(300), *range(1000, 1300)])
    assert not out[2000].kept and not out[2000].base_failed
    assert not out[2001].kept and not out[2001].base_failed
    assert all(out[i].base_failed and not out[i].kept for i in (2002, 2003, 2004))
    assert quality_rules(docs.limit(0)).count() == 0
