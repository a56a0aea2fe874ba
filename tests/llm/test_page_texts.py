"""Main text of pages made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from chunkclust.llm import html_text

SCHEMA = "page_id long, url string, html string, host string"


def texts(spark, rows):
    """{page_id: text} of (page_id, host, html) rows."""
    pages = spark.createDataFrame([(i, f"http://{host}/{i}", page, host) for i, host, page in rows], SCHEMA)
    found = html_text.extract_text(pages, html_text.infer_wrappers(pages)).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def site(host, first, layout, n=6):
    """Pages of one layout, whose words differ from page to page."""
    return [(i, host, layout.format(i=i, long=f"story{i} " * 50)) for i in range(first, first + n)]


def test_articles_are_kept_whole_and_templates_dropped(spark):
    rows = site("a.example", 0, "<body><article><h1>Title {i}</h1><p>Lead {i}</p><section><p>{long}</p></section></article></body>")
    rows += site("b.example", 10, "<body class='has-sidebar sticky-header'><article class='category-notice'><header class='entry-header'>"
                                  "<h1>Title {i}</h1></header><p>{long}</p></article><div class='sidebar'>Other {i}</div></body>")
    rows += site("c.example", 20, "<body><div class='x1'><div class='x7'>Open from nine to five</div><h2>Part {i}</h2><p>{long}</p></div></body>")
    found = texts(spark, rows)
    for i in range(6):
        assert found[i] == f"Title {i}\n\nLead {i}\n\n" + f"story{i} " * 49 + f"story{i}"
        assert found[10 + i] == f"Title {10 + i}\n\n" + f"story{10 + i} " * 49 + f"story{10 + i}"
        assert found[20 + i] == f"Part {20 + i}\n\n" + f"story{20 + i} " * 49 + f"story{20 + i}"


def test_copies_of_a_page_are_no_template(spark):
    """One article under several addresses keeps its text, although it never varies."""
    page = "<body><nav>Home</nav><article><h1>One</h1><p>Same words</p></article></body>"
    assert set(texts(spark, [(i, "a.example", page) for i in range(5)]).values()) == {"One\n\nSame words"}


def test_odd_pages(spark):
    varied = "".join(f"<{tag}>{n}</{tag}>" for n, tag in enumerate(random.Random(1).choices(["p", "h2", "h3", "pre", "dd"], k=6000)))
    rows = [(1, "a.example", None), (2, "a.example", ""), (3, "a.example", "<p></p>"), (4, "", "plain &lt;words&gt;"),
            (5, "b.example", f"<body>{varied}</body>"), (6, "b.example", f"<body>{varied[9:]}<p>end</p></body>"), (6, "b.example", "<p>again")]
    pages = spark.createDataFrame([(i, None, page, host) for i, host, page in rows], SCHEMA)
    found = html_text.extract_text(pages, html_text.infer_wrappers(pages)).collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: r.text for r in found}
    assert [by_id[i] for i in (1, 2, 3, 4)] == ["", "", "", "plain <words>"]
    assert by_id[5] == "\n\n".join(map(str, range(6000)))
    assert html_text.extract_text(pages.limit(0), html_text.infer_wrappers(pages.limit(0))).count() == 0


def test_many_layouts_are_aligned_in_portions(spark):
    """A host with more layouts than one portion has one wrapper, and its notice is found in all of them."""
    tags = ["p", "h2", "h3", "pre"]
    layouts = list(itertools.product(tags, repeat=3))
    rows = [(i, "a.example", "<body><div id='z'>Always here</div><article>" + "".join(f"<{t}>{t}{k} of {i}</{t}>" for k, t in enumerate(layout))
             + "</article></body>") for i, layout in enumerate(layouts)]
    pages = spark.createDataFrame([(i, None, page, host) for i, host, page in rows], SCHEMA)
    wrapper, = html_text.infer_wrappers(pages, portion=4).collect()
    assert "body/div.z=" in wrapper.wrapper and wrapper.marks_articles and len(wrapper.template) == 1


@pytest.mark.parametrize("table", [1, 50, 1 << 20])
def test_common_places_are_a_longest_common_subsequence(table):
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = (rng.integers(0, 4, rng.integers(0, 30)) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in itertools.product(range(len(a)), range(len(b))):
            best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        found = html_text.common_places(a, b, table)
        assert len(found) == best[-1, -1] and all(a[i] == b[j] for i, j in found)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in itertools.pairwise(found))
