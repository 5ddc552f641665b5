"""Main text of pages made up for these tests, and the minimum cut against all labellings."""

import itertools
import random
import time

import pytest

from tidemark.llm.main_text import main_text, minimum_cut

STORY = ["The new bridge"] + [f"Part {i} of the story tells how the town built its bridge over the river." for i in range(8)]


def page(start, end, link=""):
    story = f"<h1>{STORY[0]}</h1>" + "".join(f"<p>{p}</p>" for p in STORY[1:])
    return (
        "<html><body class='page'><nav><a href='/'>Home</a> <a href='/n'>News</a></nav>"
        f"{start}{story}{link}{end}"
        "<div class='related-posts'><ul><li><a href='/a'>Another story</a></li><li><a href='/b'>A third one</a></li></ul></div>"
        "<div class='comments-area'><p>A reader says at some length that the old bridge was nicer.</p></div>"
        "<div class='cookie-banner'>We use cookies.</div><footer>Imprint</footer></body></html>"
    )


@pytest.mark.parametrize(
    "start, end",
    [("<article>", "</article>"), ("<main><div>", "</div></main>"), ("", "")]
    + [(f"<div class='{name}'>", "</div>") for name in ("page", "has-sidebar", "no-ads", "search-results", "share-enabled", "sidebar", "ads wide")],
)
def test_story_is_found_in_any_wrapper(start, end):
    assert main_text(page(start, end)) == " ".join(STORY)


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<div>", "</div>")])
def test_link_after_the_story_stays(start, end):
    assert main_text(page(start, end, "<p><a href='/r'>See the full report</a></p>")) == " ".join([*STORY, "See the full report"])


def test_cut_equals_all_labellings():
    rng = random.Random(5)
    for _ in range(200):
        n = rng.randrange(1, 8)
        gain = [rng.uniform(-1, 1) for _ in range(n)]
        ties = [(a, b, rng.random()) for a in range(n) for b in range(a) if rng.random() < 0.5]
        value = lambda label: sum(g for g, k in zip(gain, label) if k) - sum(w for a, b, w in ties if label[a] != label[b])
        best = max(map(value, itertools.product([False, True], repeat=n)))
        assert value(minimum_cut(gain, ties)) == pytest.approx(best)


def test_long_pages_are_quick():
    blocks = [f"<p>Text {i} with a few more words.</p>" if i % 3 else f"<div><a href='/{i}'>link {i}</a></div>" for i in range(8000)]
    start = time.process_time()
    main_text("".join(blocks))
    assert time.process_time() - start < 5
