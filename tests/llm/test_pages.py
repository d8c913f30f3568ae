import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brinkwatch.llm import queries
from brinkwatch.llm.pages import wrappers
from brinkwatch.llm.pages.article import extract_article_text
from brinkwatch.llm.pages.extraction import infer_wrappers, with_main_text
from brinkwatch.llm.pages.markup import tokenize
from tests.llm.texts import prose, with_conflicting_columns
from tests.support import collect_by_key, get_sample_dir

SCHEMA = "page_id long, url string, html string"
# Synthetic sites, each defined as (page template, reader comment template).
SITE_TEMPLATES = {
    "semantic": (
        "<header><h1>Daily Site</h1><nav>{menu}</nav></header><main>"
        "<article><header><h1>{title}</h1><p>By {name}</header>{first}<aside>{advert}</aside>{rest}"
        "<footer>Tags</footer></article><section id=comments>{comments}</section></main>"
        "<form><label>Mail</label><input></form><footer>{advert}</footer>",
        "<article><h4>{name}</h4><p>{text}</p></article>",
    ),
    "named": (
        "<div class='page sidebar-left'><div class=cookieBar>We use cookies.</div><div id=top-menu>{menu}</div>"
        "<div class='post post-{number}'><div class=title><h1>{title}</h1></div><div class=entry>{first}"
        "<div class=ad-slot>{advert}</div>{rest}</div></div><div class=sidebar><p>{advert}</div>{comments}</div>",
        "<div class=comment><b>{name}</b><p>{text}</p></div>",
    ),
    "obscure": (
        "<div class=k1>{menu}</div>"
        "<div class=k2><p>We store small files on your device, for our own good reasons.</div>"
        "<div class=k3><div class=k4><h1>{title}</h1>{first}<p class=k5>Support us today!</p>{rest}"
        "<div class=k6>{menu}</div></div><div class=k7><h3>Voices</h3>{comments}</div></div>"
        "<div class=k8>{advert}</div>",
        "<div class=k9><span>{name}</span><p>{text}</p></div>",
    ),
    "bare": (
        "<div>{menu}</div><div><h1>{title}</h1>{first}{rest}{comments}</div><div>{advert}</div><div>All ours.</div>",
        "<div><i>{name}</i><p>{text}</p></div>",
    ),
    "table": (
        "<form><table><tr><td colspan=2>Welcome to our site<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}"
        "<tr><td colspan=2>{advert}</table></form>",
        "",
    ),
}


def make_page(site: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    page_template, comment_template = SITE_TEMPLATES[site]
    title, *paragraphs = (
        prose(rng.random(), size)
        for size in [6, *(rng.randrange(3, 80) for _ in range(rng.randrange(1, 7)))]
    )
    block_templates = [
        "<p>{}</p>",
        "<p>{}</p>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
    ]
    page = page_template.format(
        number=seed,
        name=prose(rng.random(), 2),
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(
            rng.choice(block_templates).format(text) for text in paragraphs[1:]
        ),
        advert=prose(rng.random(), 12),
        menu="<ul>"
        + "".join(
            f"<li><a href='/{n}'>{prose(rng.random(), 2)}</a>"
            for n in range(rng.randrange(2, 6))
        )
        + "</ul>",
        comments="".join(
            comment_template.format(name=prose(n, 2), text=prose(rng.random(), 90))
            for n in range(rng.randrange(5))
        ),
    )
    return (
        f"<!doctype html><html><head><title>{title}</title></head><body>{page}",
        "\n\n".join([title, *paragraphs]),
    )


def induce_wrapper(pages: list[str]) -> wrappers.Term:
    return reduce(
        wrappers.align, (wrappers.build_page_wrapper(tokenize(page)) for page in pages)
    )


def extract_single_page_text(markup: str) -> str:
    page = tokenize(markup)
    return extract_article_text(
        page, wrappers.match(wrappers.build_page_wrapper(page), page)
    )


def test_alignment_generalizes_mismatches_to_slots_optionals_and_repeats():
    pages = [
        "<h1>A</h1><dl><dt>a<dd>b</dl><footer>Same</footer>",
        "<h1>B</h1><p>Lead</p><dl><dt>c<dd>d<dt>e<dd>f</dl><footer>Same</footer>",
    ]
    assert wrappers.pattern(induce_wrapper(pages)) == (
        "<html><h1>#slot</h1>(<p>#constant</p>)?"
        "<dl>((<dt>#slot</dt>)?(<dd>#slot</dd>)?)+</dl><footer>#constant</footer></html>"
    )


HTML_FRAGMENTS = "<div>|</div>|<p>|</p>|<ul>|<li>|</ul>|<h1>|</h1>|<nav>|<a href=x>|a|b|<|<!--|<svg>".split(
    "|"
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join),
        min_size=2,
        max_size=6,
    )
)
def test_merged_wrapper_matches_all_source_pages(pages):
    merged = wrappers.from_json(
        wrappers.to_json(
            wrappers.align(induce_wrapper(pages[::2]), induce_wrapper(pages[1::2]))
        )
    )
    for page in map(tokenize, pages):
        assert isinstance(extract_article_text(page, wrappers.match(merged, page)), str)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join),
        min_size=2,
        max_size=6,
    )
)
def test_host_stats_give_same_text_as_wrapper_aligned_in_any_order(pages):
    host_stats = {
        path: term.totals
        for path, term in wrappers.index_terms_by_path(
            induce_wrapper(pages[::-1]), "host"
        ).items()
    }
    for page in map(tokenize, pages):
        page_wrapper = wrappers.apply_host_stats(
            wrappers.build_page_wrapper(page), "host", host_stats
        )
        host_wrapper = induce_wrapper(pages)
        assert extract_article_text(
            page, wrappers.match(page_wrapper, page)
        ) == extract_article_text(page, wrappers.match(host_wrapper, page))


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain <b>bo</b>ld &amp;amp; &#x263A;&nbsp;1 < 2", "plain bold &amp; ☺ 1 < 2"),
        (
            "<p title='a>b'>one<br>\n two<script>'</p>'</script> three<!-- <p> --><P>four",
            "one two three\n\nfour",
        ),
        (
            "<p>see <button>Go</button><svg><g>x</g></svg><a href=x>it</a> right now<p hidden>no",
            "see it right now",
        ),
        (
            "<nav><a href=/>Home</a><article><h1>Title</h1><p>Text</article>",
            "Title\n\nText",
        ),
        (
            "<div class=has-sidebar><ul><li>a<ul><li>b</ul><li>c</ul></div>",
            "a\n\nb\n\nc",
        ),
        ("<nav>menu</nav><style>p {}", ""),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
    ],
    ids=[
        "references",
        "blocks",
        "controls",
        "open menu",
        "nested list",
        "nothing",
        "deep",
    ],
)
def test_extracts_text_from_single_page(markup, text):
    assert extract_single_page_text(markup) == text


@pytest.mark.parametrize("depth", [98, 100, 5000])
@pytest.mark.parametrize("unclosed", ["<div>", "<div class=sidebar-left>"])
def test_removes_boilerplate_at_any_nesting_depth(unclosed, depth):
    text = prose(1, 50)
    advert = f"<div class=ad>{'<div>' * depth}Buy{'</div>' * depth} now</div>"
    article = f"<h1>Title</h1><p>{text}<button>Go</button></p>{advert}<p>End</p>"
    page = f"{unclosed * depth}<nav>Menu</nav>{article}<form>Mail</form>{'<footer>Ours' * 40}"
    assert extract_single_page_text(page) == f"Title\n\n{text}\n\nEnd"


def test_keeps_duplicate_article_text_when_menus_and_ads_vary():
    template = "<div><a href=/>Day {0}</a></div><div class=ad>Offer {0}</div><article><h1>Title</h1><p>Text</article>"
    pages = [template.format(n) for n in range(5)]
    page = tokenize(pages[0])
    assert (
        extract_article_text(page, wrappers.match(induce_wrapper(pages), page))
        == "Title\n\nText"
    )


# Synthetic articles, each defined as (markup, expected text blocks). {a}, {b} and {c} vary per page.
ARTICLE_TEMPLATES = {
    "constant headings": (
        "<article><h1>{a}</h1><h2>Ingredients</h2><p>{b}</p><h2>Method</h2><p>{c}</p></article>",
        "{a}|Ingredients|{b}|Method|{c}",
    ),
    "table head": (
        "<h1>{a}</h1><p>{b}<table><tr><th>Size<tr><td>{c}</table>",
        "{a}|{b}|Size|{c}",
    ),
    "heading of a menu": (
        "<h1>{a}</h1><p>{b}<h3>Read on</h3><ul><li><a href=/x>{c}</a></ul><p>{c}",
        "{a}|{b}|{c}",
    ),
    "copies beside a date": (
        "<div><p>One short story that every page of this host tells in the same words.</p></div><div>Day {n}</div>",
        "One short story that every page of this host tells in the same words.",
    ),
    "steps": (
        "<article><h1>{a}</h1><ol><li><b>Mix</b><p>{b}</p></li><li><b>Bake</b><p>{c}</p></li></ol></article>",
        "{a}|Mix|{b}|Bake|{c}",
    ),
    "numbered steps": (
        "<h1>{a}</h1><div><b>Step 1</b><p>{b}</p></div><div><b>Step 2</b><p>{c}</p></div>",
        "{a}|Step 1|{b}|Step 2|{c}",
    ),
    "questions": (
        "<h1>{a}</h1><div class=q><b>Why {n}?</b><p>{b}</p></div><div class=q><b>How?</b><p>{c}</p></div>",
        "{a}|Why {n}?|{b}|How?|{c}",
    ),
    "topic classes": (
        "<article class='post tag-search tag-ads'><h2>{a}</h2><p>{b}</p></article>",
        "{a}|{b}",
    ),
    "section id": (
        "<h1>{a}</h1><p>{b}</p><section id=related-work><p>{c}</p></section>",
        "{a}|{b}|{c}",
    ),
    "furniture inside": (
        "<article><p>{b}<div class=related-posts>{c}</div><p class=ad-leader>{a}</article>",
        "{b}",
    ),
    "inline class": (
        "<p>{b} <span class=share-price>12.50</span> <span class=share>Send</span>{c}",
        "{b} 12.50 {c}",
    ),
    "layout form": (
        "<form><div><h2>{a}</h2><p>{b}</p><p>{c}</p></div></form>",
        "{a}|{b}|{c}",
    ),
    "own anchor": (
        "<h1>{a}</h1><p>{b}<h2><a href=#more>More on {n}</a></h2><p>{c}",
        "{a}|{b}|More on {n}|{c}",
    ),
    "notice": (
        "<article><h1>{a}</h1><p>{b}<p>Subscribe to our newsletter today<p>{c}</article>",
        "{a}|{b}|{c}",
    ),
}


def make_article_pages(name: str, n_pages: int) -> list[tuple[str, list[str]]]:
    markup, blocks = ARTICLE_TEMPLATES[name]
    page_values = [
        {"n": n, "a": prose(n, 5), "b": prose(n + 100, 40), "c": prose(n + 200, 30)}
        for n in range(n_pages)
    ]
    menu = "<nav><a href=/>Home</a></nav>"
    return [
        (menu + markup.format(**values), blocks.format(**values).split("|"))
        for values in page_values
    ]


@pytest.mark.parametrize("n_pages", [1, 2, 3, 25])
@pytest.mark.parametrize("name", ARTICLE_TEMPLATES)
def test_extraction_keeps_all_article_text_and_is_exact_with_three_or_more_pages(
    name, n_pages
):
    cases = make_article_pages(name, n_pages)
    wrapper = induce_wrapper([markup for markup, _ in cases])
    for markup, blocks in cases:
        page = tokenize(markup)
        actual = extract_article_text(page, wrappers.match(wrapper, page)).split("\n\n")
        assert actual == blocks if n_pages >= 3 else set(blocks) <= set(actual)


def test_detects_constant_text_between_paragraphs_from_term_rows(spark):
    cases = [
        (name, *page)
        for name in ARTICLE_TEMPLATES
        for page in make_article_pages(name, 4)
    ]
    pages_df = spark.createDataFrame(
        [(n, f"//{name}", page) for n, (name, page, _) in enumerate(cases)], SCHEMA
    )
    actual = sorted(
        with_main_text(pages_df, infer_wrappers(pages_df, max_terms=3)).collect()
    )
    assert [row.text.split("\n\n") for row in actual] == [
        blocks for *_, blocks in cases
    ]


def test_extracts_exact_article_text_across_site_templates(spark, any_size):
    cases = [
        (site, *make_page(site, seed)) for site in SITE_TEMPLATES for seed in range(25)
    ]
    pages_df = spark.createDataFrame(
        [
            (n, f"https://{site}.example/{n}", page)
            for n, (site, page, _) in enumerate(cases)
        ],
        SCHEMA,
    )
    actual = collect_by_key(with_main_text(pages_df.repartition(5)), "page_id")
    assert {
        cases[n][0] for n, row in actual.items() if row.text != cases[n][2]
    } == set()


def test_extracts_text_when_stored_wrapper_does_not_match(spark):
    page, text = make_page("semantic", 1)
    pages_df = spark.createDataFrame([(1, "http://a.example/", page)], SCHEMA)
    assert (
        with_main_text(pages_df, infer_wrappers(pages_df, max_terms=3)).first().text
        == text
    )


def test_extracted_text_is_independent_of_max_terms(spark, any_size):
    cases = [
        (site, *make_page(site, seed)) for site in SITE_TEMPLATES for seed in range(25)
    ]
    cases += [
        cases[30],
        ("named", None, ""),
        ("named", "", ""),
        ("tiny", "<p>alone", "alone"),
    ]
    rows = [
        (n, f"https://{site}.example/{n}", page)
        for n, (site, page, _) in enumerate(cases)
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).repartition(5),
        "host",
        "digest",
        "totals",
        "wrapper",
    )
    actual = with_main_text(pages_df, infer_wrappers(pages_df, max_terms=3)).collect()
    assert sorted((row.page_id, row.text) for row in actual) == [
        (n, text) for n, (_, _, text) in enumerate(cases)
    ]


def test_host_with_many_layouts_keeps_headlines_on_seen_and_unseen_pages(spark):
    cases = [make_page("named", seed) for seed in range(1000)]
    rows = [
        (n, "http://a.example", f"<section class=s{n % 200}x>{page}")
        for n, (page, _) in enumerate(cases)
    ]
    rows[-1] = (*rows[-1][:2], rows[-1][2] + "<footer>New</footer>")
    pages_df = spark.createDataFrame(rows, SCHEMA)
    actual = collect_by_key(
        with_main_text(pages_df, infer_wrappers(pages_df.where("page_id < 800"))),
        "page_id",
    )
    assert sum(actual[n].text != text for n, (_, text) in enumerate(cases)) == 0


def test_handles_edge_case_rows_and_empty_table(spark):
    paragraphs = [prose(n, 10) for n in range(20_000)]
    rows = [(1, None, "<p>no host"), (2, "junk", None), (3, "http://a.example", "")]
    rows += [(None, "http://b.example", "<p>copy")] * 4
    rows.append((4, "http://a.example", "<p>" + "<p>".join(paragraphs)))
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "text", "host", "wrapper", "page"
    )
    actual = with_main_text(pages_df).collect()
    assert len(actual) == len(rows) and {row.wrapper for row in actual} == {"own"}
    assert {row.page_id: row.text for row in actual} == {
        1: "no host",
        2: "",
        3: "",
        None: "copy",
        4: "\n\n".join(paragraphs),
    }
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_report_extracts_article_elements_from_sample_data(spark):
    sample_dir = get_sample_dir("sf0.01")
    actual = collect_by_key(queries.page_texts(spark, sample_dir), "page_id")
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        assert actual[page.page_id].text == "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
