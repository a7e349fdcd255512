"""Tests that extraction returns complete articles without site boilerplate. All test pages are synthetic."""

import html
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fairfunnel.llm import html_extraction, jobs, suffix_array
from fairfunnel.llm.arrays import lengths_to_offsets
from fairfunnel.llm.html_blocks import read_blocks
from fairfunnel.llm.html_extraction import extract_main_text
from fairfunnel.llm.html_template import extract_block_features
from fairfunnel.llm.suffix_array import repeated_stretches, sort_suffixes
from fairfunnel.plans.frames import literal_frame
from fairfunnel.plans.skew import HOT_KEY_ROWS
from fairfunnel.sources.scratch import scratch_folder
from tests.llm.corpus import random_words, with_clashing_columns
from tests.tables import read_table, collect_sorted_tuples

LAYOUTS = {
    "semantic": (
        "<header><h1>{site}</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>{date}</header>"
        "{first}<div class='ad-slot'>{advert}</div>{rest}<footer>{notice}</footer></article>"
        "<section id=comments>{comments}</section></main><aside><p>{teaser}</aside><footer>{legal}</footer>"
    ),
    "named": (
        "<div class='page has-sidebar'><div id=topNav>{menu}</div><div class='cookie-bar'>{notice}</div>"
        "<div class='content-sidebar-wrap'><div class=post><h1>{title}</h1><div class=entry>{first}{rest}</div></div>"
        "<div class=comment-list>{comments}</div><div class=sidebar><p>{teaser}</div></div><div>{legal}</div></div>"
    ),
    "unnamed": (
        "<div class=a1>{site}{menu}</div><div class=a2>{notice}</div><div class=a3><h1>{title}</h1>{first}"
        "<div class=a4>{advert}</div>{rest}<p>{legal}</p></div>"
        "<div class=a5>{comments}</div><div class=a6>{teaser}</div>"
    ),
    "sections": (
        "<div>{menu}</div><div><h1>{title}</h1><section>{first}</section><div>{advert}</div>"
        "<section>{rest}</section></div>"
        "<form><p>{notice}<input name=q><button>Go</button></form><div>{legal}</div>"
    ),
    "table": (
        "<table><tr><td colspan=2>{site}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}"
        "<tr><td>{notice}<td>{legal}</table>"
    ),
    "flat": "<p>{site}</p>{menu}<p>{notice}</p><h1>{title}</h1>{first}{rest}<p>{legal}</p>",
    "chapters": "{menu}<main><h1>{title}</h1><section id=history>{first}</section><section id=usage>{rest}</section>",
    "lead": "<main><h1>{title}</h1><div class=intro>{first}</div><div class=rest>{rest}</div></main><p>{teaser}",
    "paper": "<article><h1>{title}</h1>{first}<section id=related-work>{rest}</section><p class=share>{legal}",
    "shared": "<article><h1>{title}</h1><div class='body share-enabled'>{first}{rest}</div></article>{comments}",
    "code": "<article><pre><span class=hljs-comment>{title}</span></pre>{first}{rest}<ol class=comments>{comments}",
}

SINGLE_PAGES = {
    "references": (
        "<p>a&amp;b &lt;p&gt;\n\t&#233;&nbsp; <i>c</i>d <p> <p>e<br>f",
        "a&b <p> é cd\ne\nf",
    ),
    "hidden": (
        "<script>'<p>no'</script><style>p{}</style><!-- <p>no --><p hidden>no<p>yes<span class=ad>no</span>",
        "yes",
    ),
    "structure": (
        "<article><h2>Head</h2><ul><li>one<li>two</ul><table><tr><td>1<td>2</table></article>",
        "Head\none\ntwo\n1\n2",
    ),
    "wrapped": (
        "<form><main><p>All of it is in a form.<p><a href=/>A linked line</a></main></form>",
        "All of it is in a form.\nA linked line",
    ),
    "no-article": ("<nav>menu</nav><article></article><footer>legal</footer>", ""),
    "no-markup": ("only text </div> 1 < 2", "only text 1 < 2"),
    "deep": ("<div>" * 5_000 + "deep", "deep"),
    "cut-off": ("<P TITLE='a>b'>text<svg/> more</P><div class=\"cut", "text more"),
    "hostile": ("<p>&#" + "9" * 5_000 + ";" + "<a <!--" * 100_000, "\ufffd"),
}


def make_site(layout, n_pages, seed=0):
    """Return (HTML, article text) pairs. The first third of the pages share the same article."""
    rng = Random(seed)

    def make_sentence(n_words):
        return " ".join(random_words(rng, n_words))

    menu = (
        "<ul>"
        + "".join(f"<li><a href=/>{word}</a>" for word in random_words(rng, 5))
        + "</ul>"
    )
    boilerplate = {
        "site": make_sentence(3),
        "menu": menu,
        "notice": make_sentence(40),
        "legal": make_sentence(12),
    }
    adverts = [make_sentence(10) for _ in range(3)]
    pages = []
    for page_id in range(n_pages):
        if page_id == 0 or page_id >= n_pages // 3:
            title, *paragraphs = blocks = [
                make_sentence(5),
                *(make_sentence(rng.randint(2, 80)) for _ in range(rng.randint(1, 6))),
            ]
        page = LAYOUTS[layout].format(
            **boilerplate,
            title=title,
            first=f"<p>{paragraphs[0]}</p>",
            rest="".join(f"<p>{paragraph}" for paragraph in paragraphs[1:]),
            date=f"Day {page_id}",
            advert=rng.choice(adverts),
            teaser=make_sentence(15),
            comments="".join(
                f"<div><b>{make_sentence(1)}</b><p>{make_sentence(25)}</div>"
                for _ in range(rng.randint(0, 4))
            ),
        )
        pages.append(
            (f"<html><head><title>{title}</title><body>{page}", "\n".join(blocks))
        )
    return pages


def extract_with_expected(spark, hosts):
    """Run extraction and return (extracted texts, expected texts) for each host."""
    rows = [
        (i, f"http://{host}/", page)
        for host, pages in hosts.items()
        for i, (page, _) in enumerate(pages)
    ]
    result = collect_sorted_tuples(
        extract_main_text(
            literal_frame(spark, rows, "page_id long, url string, html string")
        )
    )
    return {
        host: (
            [text for _, url, text, _ in result if url == f"http://{host}/"],
            [text for _, text in pages],
        )
        for host, pages in hosts.items()
    }


def make_articles(rng, n_pages, css_class, notice):
    texts = (" ".join(random_words(rng, 60)) for _ in range(n_pages))
    return [
        (f"<article class='{css_class} x'><p>{text}<p>{notice}</article>", text)
        for text in texts
    ]


def make_synthetic_hosts():
    rng = Random(0)
    notice = " ".join(random_words(rng, 45))
    hosts = {
        f"{layout}-{seed}": make_site(layout, 30, seed)
        for layout in LAYOUTS
        for seed in range(3)
    }
    hosts["rare-section"] = (
        make_articles(rng, 100, "a", "")
        + make_articles(rng, 6, "b", notice)
        + [("<nav>menu</nav>", "")]
    )
    # Duplicate pages count once, so this notice is on too few distinct pages to be boilerplate.
    hosts["copies"] = [
        (page, f"{text}\n{notice}") for page, text in make_articles(rng, 4, "a", notice)
    ] * 10
    hosts["dated-notice"] = [
        row
        for day in range(9)
        for row in make_articles(rng, 1, "a", f"{notice} on day {day}")
    ]
    articles = make_articles(rng, 9, "a", notice)
    hosts["headings"] = [
        (page.replace("<p>", "<h2>History</h2><p>", 1), f"History\n{text}")
        for page, text in articles
    ]
    return hosts | {name: [page] for name, page in SINGLE_PAGES.items()}


@pytest.fixture(scope="module")
def outcomes(spark):
    return extract_with_expected(spark, make_synthetic_hosts())


@pytest.mark.parametrize("host", make_synthetic_hosts())
def test_extracts_full_articles_across_layouts_and_duplicates(outcomes, host):
    texts, expected = outcomes[host]
    assert texts == expected


def test_boilerplate_remains_without_suffix_array(spark, monkeypatch):
    empty_df = literal_frame(
        spark, [], "page long, block int, start int, n_pages array<long>"
    )
    monkeypatch.setattr(html_extraction, "repeated_stretches", lambda *_: empty_df)
    texts, expected = extract_with_expected(spark, {"flat": make_site("flat", 10)})[
        "flat"
    ]
    assert all(
        len(text) > len(article) for text, article in zip(texts, expected, strict=True)
    )


def test_removes_only_paragraphs_on_at_least_80_percent_of_pages(spark):
    rng = Random(3)
    line_probs = {
        " ".join(random_words(rng, rng.choice([1, 4, 5, 9, 70]))): weight / 20
        for weight in range(8, 21)
    }
    pages = [
        [
            " ".join(random_words(rng, 900)),
            *(line for line in line_probs if rng.random() < line_probs[line]),
        ]
        for _ in range(40)
    ]
    page_counts = Counter(line for lines in pages for line in lines)
    pairs = [
        (
            "<p>".join(["", *lines]),
            "\n".join(line for line in lines if page_counts[line] < 32),
        )
        for lines in pages
    ]
    texts, expected = extract_with_expected(spark, {"host": pairs})["host"]
    assert texts == expected and min(
        page_counts[line] for line in line_probs
    ) < 32 < max(page_counts.values())


@given(
    st.lists(
        st.tuples(
            st.integers(0, 1), st.lists(st.integers(0, 2), min_size=1, max_size=6)
        ),
        min_size=1,
    )
)
def test_sort_suffixes_returns_order_and_lcp_array(suffixes):
    prefix_keys, tokens = zip(*suffixes, strict=True)
    order, lcp = sort_suffixes(
        np.array(prefix_keys),
        np.concatenate(tokens),
        lengths_to_offsets(list(map(len, tokens))),
    )
    assert [suffixes[i] for i in order] == sorted(suffixes)
    expected_lcp = [
        len(commonprefix([a[1], b[1]])) if a[0] == b[0] else 0
        for a, b in pairwise(sorted(suffixes))
    ]
    assert lcp.tolist() == [0, *expected_lcp]


def test_repeated_span_counts_are_bounded_and_independent_of_partitioning(spark):
    rng = Random(4)
    small_batch_session = spark.newSession()
    small_batch_session.conf.set(HOT_KEY_ROWS, "5")
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    passages = [random_words(rng, 90) for _ in range(3)]
    pages = [
        [
            rng.choice(passages)[: rng.randrange(90)] + random_words(rng, 9)
            for _ in range(3)
        ]
        for _ in range(40)
    ]
    rows = [
        (1, page, page, "\n".join(map(" ".join, blocks)), [0] * 3)
        for page, blocks in enumerate(pages)
    ] * 2

    def collect_spans(session):
        pages_df = literal_frame(
            session,
            rows,
            "host long, page long, version long, text string, marks array<int>",
        )
        with scratch_folder(session) as scratch_dir:
            return {
                (*position, tuple(n_pages))
                for *position, n_pages in collect_sorted_tuples(
                    repeated_stretches(pages_df, 5, scratch_dir)
                )
            }

    spans = collect_spans(spark)
    assert (
        spans == collect_spans(small_batch_session)
        and max(len(n_pages) for *_, n_pages in spans) > 10
    )

    def count_pages_with(words):
        return sum(" ".join(words) in text for _, _, _, text, _ in rows[: len(pages)])

    for page, block, start, n_pages in spans:
        for end, n in enumerate(n_pages[4:], start=start + 5):
            assert (
                count_pages_with(pages[page][block][: end + 5])
                <= n
                <= count_pages_with(pages[page][block][start:end])
            )


@pytest.mark.parametrize(("lane_bytes", "hot_rows"), [(1 << 20, "50000"), (100, "7")])
def test_finds_every_shared_five_gram_at_any_offset(
    spark, monkeypatch, lane_bytes, hot_rows
):
    rng, spark = Random(5), spark.newSession()
    spark.conf.set(HOT_KEY_ROWS, hot_rows)
    monkeypatch.setattr(suffix_array, "_MAX_LANE_BYTES", lane_bytes)
    phrases = [random_words(rng, length) for length in (5, 5, 6, 9, 14, 40)]
    pages = [
        [
            word
            for phrase in rng.sample(phrases, 3)
            for word in random_words(rng, rng.randrange(20)) + phrase
        ]
        for _ in range(30)
    ]
    rows = [
        (page % 2, page, page, " ".join(words), [0]) for page, words in enumerate(pages)
    ]
    pages_df = literal_frame(
        spark, rows, "host long, page long, version long, text string, marks array<int>"
    )
    with scratch_folder(spark) as scratch_dir:
        spans = collect_sorted_tuples(repeated_stretches(pages_df, 5, scratch_dir))
    actual = {
        (page, start + offset): n
        for page, _, start, n_pages in spans
        for offset, n in enumerate(n_pages[4:])
    }
    ngrams = {
        (page, start): (page % 2, *words[start : start + 5])
        for page, words in enumerate(pages)
        for start in range(len(words) - 4)
    }
    page_counts = Counter(
        ngram for _, ngram in {(page, ngram) for (page, _), ngram in ngrams.items()}
    )
    assert actual == {
        position: page_counts[ngram]
        for position, ngram in ngrams.items()
        if page_counts[ngram] > 1
    }


def test_removes_boilerplate_whose_first_word_varies_by_page(spark):
    rng = Random(6)
    notice = "readers found this page helpful and signed up for our weekly letter"
    pages = [
        row
        for count in range(9)
        for row in make_articles(rng, 1, "a", f"{count} {notice}")
    ]
    texts, expected = extract_with_expected(spark, {"host": pages})["host"]
    assert texts == expected


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <nav> </nav> <a <![ <!-- <h1> <svg> &#x & > x é".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        block.first <= block.number < block.end
        for block in extract_block_features(read_blocks("".join(fragments)))
    )


def test_preserves_edge_case_rows_and_heavily_duplicated_pages(strained):
    long_text = " ".join(random_words(Random(0), 100_000))
    rows = [
        (i, f"https://Big.example/{i}", *page)
        for i, page in enumerate(make_site("unnamed", 150))
    ]
    rows += [
        (200 + i, f"//small.example:80?{i}", *page)
        for i, page in enumerate(make_site("flat", 5))
    ]
    rows += [
        (300, None, None, ""),
        (301, "junk", "", ""),
        (302, "http://long.example", f"<p>{long_text}", long_text),
    ]
    rows += [
        (303, "http://echo.example", f"<div class=v{i % 3}>again", "again")
        for i in range(400)
    ]
    rows = [(None, None, "<p>No id", "No id"), rows[0], *rows]
    pages_df = with_clashing_columns(
        literal_frame(
            strained, rows, "page_id long, url string, html string, text string"
        )
    )
    assert collect_sorted_tuples(extract_main_text(pages_df)) == [
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_articles_from_sample_pages(spark, shop):
    def extract_article(page):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )

    expected = sorted(
        (row["page_id"], extract_article(row["html"]))
        for row in read_table(shop, "pages")
    )
    assert (
        collect_sorted_tuples(jobs.html_extraction(spark, shop), "page_id", "text")
        == expected
    )
