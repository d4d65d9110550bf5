"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import random
import re
from itertools import product

import pytest

from clipyard.llm import jobs
from clipyard.llm.extraction import extract_main_text, infer_wrappers
from clipyard.llm.markup import Tokenizer
from clipyard.llm.page_tree import TEXT_LABEL, parse_page
from clipyard.llm.tables import PAGES, read_pages
from clipyard.llm.wrappers import Term, generalize_template, build_template
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted

# Site templates that mark the article with semantic tags, with class names, or not at all.
TEMPLATES = {
    "semantic": """<header><h1>The site</h1>{menu}</header><main><article><header><h1>{title}</h1>
        <p>Posted today</p></header>{body}<aside>{other}</aside></article>
        <section id="comments">{comments}</section></main><footer>{other}</footer>""",
    "named": """<form><div class="page has-sidebar"><div id="topNav">{menu}</div>
        <div class="cookie-bar">{other}</div><div class="post"><h1>{title}</h1>{body}
        <div class="ad-slot-2">{other}</div><div class="commentList">{comments}</div></div>
        <div class="sidebar"><p>{other}</p></div></div></form>""",
    "obscure": """<div class="q">{menu}</div><div class="w"><h1>{title}</h1><div class="e">{body}
        <div class="r">Tell your friends about this story.</div>
        <div class="t"><h4>From our partners</h4><p>{other}</p></div><div class="y">{menu}</div>
        </div></div><div class="u">{comments}</div><div class="i"><p>{notice}</p></div>""",
    "crowded": """<header><h1>{title}</h1>{menu}</header><article><div class="z">{byline}</div>
        {body}<div class="x">{comments}{comments}</div><article>{other}</article></article>""",
    "nameless": """<div>{menu}</div><div><p>{notice}</p></div><div><h1>{title}</h1>{body}</div>
        <div>{other}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{other}</table><p>{notice}""",
}


def make_site_page(template: str, seed: int) -> tuple[str, str]:
    """Render a page from a site template and return its HTML and expected article text."""
    rng = random.Random(seed)

    def generate_words(count: int) -> str:
        return " ".join(prose(rng.getrandbits(32), count).split())

    title = generate_words(5)
    formats = ["<p>{}</p>", "<p><b>{}", "<h2>{}</h2>", "<blockquote><p>{}</blockquote>"]
    blocks = [generate_words(rng.choice((4, 60))) for _ in range(rng.choice((1, 4, 9)))]
    block_formats = [formats[0], *rng.choices(formats, k=len(blocks) - 1)]
    comment = '<div class="o"><div class="p">{}</div><p>{}</p></div>'
    page = template.format(
        title=title,
        body="".join(fmt.format(block) for fmt, block in zip(block_formats, blocks)),
        menu="<ul>"
        + "".join(f'<li><a href="/">{generate_words(2)}</a>' for _ in range(seed % 4))
        + "</ul>",
        comments="".join(
            comment.format(generate_words(1), generate_words(30))
            for _ in range(rng.randrange(4))
        ),
        other=generate_words(15),
        byline=generate_words(3),
        notice=prose(0, 400),
    )
    return page, "\n".join([title, *blocks])


def parse_elements(page: str) -> list:
    return [node for node in parse_page(Tokenizer().tokens(page)) if not node.text]


def merge_parts(parts) -> dict[int, Term]:
    """Merge wrapper parts by path, round-tripping each through JSON before aligning it."""
    wrapper = {}
    for path, part in parts:
        deserialized = Term.from_json(part.to_json())
        if wrapper.setdefault(path, deserialized) is not deserialized:
            generalize_template(wrapper[path], deserialized)
    return wrapper


def induce_wrapper(*pages: str) -> dict[int, Term]:
    return merge_parts(
        (node.path, build_template(node))
        for page in pages
        for node in parse_elements(page)
    )


def matches_wrapper(wrapper: dict[int, Term], page: str) -> bool:
    def serialize_children(element) -> str:
        return "".join(
            TEXT_LABEL if n.text else f"<{Term.of(n).label}>" for n in element.children
        )

    return all(
        re.fullmatch(wrapper[n.path].expression(), serialize_children(n))
        for n in parse_elements(page)
    )


def assert_articles_extracted(frame, rows, num_partitions: int = 3, **options) -> None:
    """Assert that the text extracted for each ``(url, html, article)`` row equals its article."""
    pages_df = frame("url string, html string, article string", *rows).repartition(
        num_partitions
    )
    actual = extract_main_text(pages_df, **options).collect()
    assert len(actual) == len(rows)
    assert sorted({row.url for row in actual if row.text != row.article}) == []


def test_mismatches_generalize_to_slots_optionals_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>Books</h1><p>Ann</p><ul><li>One</li></ul>",
        "<h1>Books</h1><p>Bo</p><div id=new>New</div><ul><li>Two<li>Three</ul>",
        "<h1>Books</h1><p>Cy</p><ul><li>Four</ul><dl><dt>a<dd>b<dt>c<dd>d</dl>",
    )
    root, *descendants = wrapper.values()
    assert root.expression() == "<h1><p>(<div.named>)?<ul>(<dl>)?"
    assert {part.expression() for part in descendants} == {
        TEXT_LABEL,
        "(<li>)+",
        "((<dt>)?(<dd>)?)+",
    }
    heading, author = root.children[:2]
    assert heading.constant is not None and author.constant is None


def test_wrapper_part_size_is_bounded_for_varied_markup():
    rng = random.Random(0)
    tags = ("div", "section", "p", "ul", "h2", "table", "figure", "blockquote")
    fragments = [
        f"<{outer}><{inner}>x</{inner}></{outer}>"
        for outer, inner in product(tags, tags)
    ]
    pages = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(1500)]
    assert max(
        len(part.children) for part in induce_wrapper(*pages).values()
    ) <= 8 * len(tags)


def test_inferred_wrapper_matches_all_input_pages():
    rng = random.Random(0)
    fragments = [
        "<div>",
        "<div class=a>",
        "</div>",
        "</div>",
        "<p>",
        "</p>",
        "<br>",
        "x",
        "y",
    ]
    for _ in range(400):
        pages = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4)]
        wrapper = merge_parts(
            [*induce_wrapper(*pages[:2]).items(), *induce_wrapper(*pages[2:]).items()]
        )
        assert all(matches_wrapper(wrapper, page) for page in pages), pages


def test_extracts_articles_from_all_templates(frame):
    rows = [
        (f"https://{name}.example.com/{seed}", *make_site_page(template, seed))
        for name, template in TEMPLATES.items()
        for seed in range(30)
    ]
    pages_df = frame("url string, html string, article string", *rows).repartition(5)
    for url, text, article in collect_sorted(
        extract_main_text(pages_df), "url", "text", "article"
    ):
        assert text == article, url


def test_keeps_sections_tables_and_div_paragraphs_in_article(frame):
    layouts = [
        "<div class=a><h1>{}</h1><div class=b>{}</div><div class=b>{}</div><p>{}</div>",
        "<article><section class=s><h2>{}</h2><p>{}</section><section class=s><h2>{}</h2><p>{}",
        "<main><p>{}<div class=t><table><tr><th>{}<tr><td>{}</table></div><ul><li>{}</ul></main>",
        "<div class=a><div class=b><h2>{}</h2><p>{}</div><div class=b><p>{}<p>{}</div></div>",
        "<div class=a>{}<br><br>{}<br>{}<figure><img><figcaption>{}</figure></div>",
    ]
    rows = []
    for seed, (host, layout) in enumerate(5 * list(enumerate(layouts))):
        blocks = [prose(10 * seed + n, count) for n, count in enumerate((3, 12, 3, 12))]
        rows.append(
            (f"http://{host}.example.com", layout.format(*blocks), "\n".join(blocks))
        )
    pages_df = frame("url string, html string, article string", *rows)
    for url, text, article in collect_sorted(
        extract_main_text(pages_df), "url", "text", "article"
    ):
        assert text == article, url


@pytest.mark.parametrize("n_pages", [1, 6])
def test_extracts_exact_article_despite_misleading_attributes_and_nesting(
    frame, n_pages
):
    layouts = [
        "<form id=all><div><a href=/>{x}</a></div><div class=a><h2>{}</h2><p>{}<p>{}<p>{}</form>",
        "<div class=content-sidebar-wrap><div><h2>{}</h2><p>{}<p>{}<p>{}</div><div id=side>{x}",
        "<article class='post comments-open'><h2>{}</h2><p>{}<p>{}<p>{}</article><footer>{x}",
        "<article><h1>{}</h1><p>{}<h2 id=legal-history>{}</h2><p>{}<h2 id=comments>{x}",
        "<article><h1>{}</h1><p>{}<div class=summary>{}</div><p>{}</article>",
        "<div id=a><h1>{0}</h1><p>{2}<div class=b><p>{1}<p>{3}</div><p>{x}</div>",
        "<article><h1>{}</h1><p>{}<p>{}<button><div>{x}</div></button><p>{}</article>",
        "<article><h1>{}</h1><p>{}</p><video><p>{x}</p></video><p>{}<p>{}</article>",
        "<article><h1>{}</h1><p>{}</p><a class=ad href=/><div>{x}</div></a><p>{}<p>{}</article>",
        "<article><h1>{}</h1><label>{x}<p>{}<p>{}<p>{}</article>",
        "<div role=dialog><p>"
        + "{x} " * 30
        + "</div><div><h2>{}</h2><p>{}<p>{}<p>{}</div>",
        "<nav><ul><li><a href=/>{x}</a></ul><article><h1>{}</h1><p>{}<p>{}<p>{}</article>",
        "<header>{x}<article><h1>{}</h1><p>{}<p>{}<p>{}</article>",
        "<nav><article>{x}</article></nav><article><h1>{}</h1><p>{}<p>{}<p>{}</article>",
        "<article><header><h1>{}</h1><p class=lead>{}<p>{x}</header><p>{}<p>{}</article>",
        "<div class=post><h2 class=post-title>{}</h2><div class=body><p>{}<p>{}<p>{}</div></div>",
        "<article><h1>{}</h1><p>{}<table><tr class=header><th>{}<tr class=odd><td>{}</table>",
        "<article><h1>{}</h1><p>{}<ins class=adsbygoogle>{x}</ins><p>{}<p>{}</article>",
        "<article><h1>{}</h1><p>{}<div aria-label=Advertisement><p>{x}</div><p>{}<p>{}</article>",
        "<article><h1>{}</h1><p>{}<div aria-label='Search for life'><p>{}<p>{}</div></article>",
        "<article><h1>{}</h1><p>{}<div data-ad-slot=7><p>{x}</div><p>{}<p>{}</article>",
        "<div aria-hidden=true><main><h1>{}</h1><p>{}<p aria-hidden=true>{x}<p>{}<p>{}</main>",
        "<div class=a><h1>{}</h1><p>{}<p>{}<p>{}<div class=commentlist><p>{x}</div></div>",
        "<div class=a><h1>{}</h1><p>{}<div class=cookiebanner><p>{x}</div><p>{}<p>{}</div>",
        "<div class=a><h1>{}</h1><p>{}<div class=werbung><p>{x}</div><p>{}<p>{}</div>",
    ]
    rows = []
    for seed, (host, layout) in enumerate(n_pages * list(enumerate(layouts))):
        block_specs = enumerate((5, 60, 8, 50, 9), start=10 * seed)
        *blocks, boilerplate = (prose(*spec).replace("\n", " ") for spec in block_specs)
        page = layout.format(*blocks, x=boilerplate)
        rows.append(
            (
                f"http://{host}.example.com",
                page,
                "\n".join(sorted(blocks, key=page.index)),
            )
        )
    pages_df = frame("url string, html string, article string", *rows)
    for url, text, article in collect_sorted(
        extract_main_text(pages_df), "url", "text", "article"
    ):
        assert text == article, url


def test_headings_distinguish_sections_from_boilerplate_and_comments(frame):
    body = prose(1, 60).replace("\n", " ")
    prefix = f"<article><h1>Title</h1><p>{body}</p>"
    suffixes = {
        "<section id=side-effects><h2>Side effects</h2><p>Few</section>": [
            "Side effects",
            "Few",
        ],
        "<div id='social_life'><h2>2. Social life</h2><p>Rich</div>": [
            "2. Social life",
            "Rich",
        ],
        "<div id=side-effects class=ad><h2>Side effects</h2><p>Buy</div>": [],
        "<section id=side-panel><h2>Weather</h2><p>Rain</section>": [],
        "<section id=related-posts><h2>Related posts</h2><p>More</section>": [],
        "<section id=cookie-notice><h2>Cookie notice</h2><p>Agree</section>": [],
        "<section><h2>3 Comments</h2><h4>Ann</h4><p>Nice</section><p>End": ["End"],
        "<h3>Leave a reply</h3><ol><li>Nice<li>No</ol><h2>Notes</h2><p>End": [
            "Notes",
            "End",
        ],
        "<h2>Responses</h2><p>Mixed": ["Responses", "Mixed"],
        "<h2>Comments on style</h2><p>Terse": ["Comments on style", "Terse"],
    }
    cases = {
        prefix + suffix: ["Title", body, *expected]
        for suffix, expected in suffixes.items()
    }
    for tag in ("h1", "h2"):
        comment_count_page = (
            f"<nav>{body}</nav><div><{tag}>Title</{tag}><h4>3 comments</h4><p>{body}"
        )
        cases[comment_count_page] = ["Title", "3 comments", body]
    rows = [(n, f"http://{n}.example.com", page) for n, page in enumerate(cases)]
    actual = dict(
        collect_sorted(extract_main_text(frame(PAGES, *rows)), "html", "text")
    )
    assert actual == {page: "\n".join(blocks) for page, blocks in cases.items()}


def test_missing_or_split_wrapper_preserves_text(frame):
    rows = [
        ("http://example.com", *make_site_page(TEMPLATES[name], seed))
        for name in ("semantic", "named")
        for seed in range(10)
    ]
    pages_df = frame("url string, html string, article string", *rows).repartition(3)
    inferred_df = infer_wrappers(pages_df)
    for wrappers_df in (inferred_df, inferred_df.limit(0)):
        assert_articles_extracted(
            frame, rows, wrappers=wrappers_df, max_wrapper_bytes=0
        )


# In these layouts {title} and {0} to {2} form the article, and {fixed} is the same on every page.
_BODY = "<p>{0}</p><p>{1}</p><p>{2}</p>"
_SHARE = "<p><a href=/a>Share {title}</a> <a href=/b>Print</a></p>"
HOST_LAYOUTS = {
    "paywall": f"<h1>{{title}}</h1><div class='article-body paywall'>{_BODY}</div>",
    "widget": f"<main><h1>{{title}}</h1><div class=builder-widget-container>{_BODY}</div></main>",
    "wrap": f"<h1>{{title}}</h1><div class=content-sidebar-wrap>{_BODY}</div><p>{{fixed}}",
    "social": f"<p>A tagline</p><div class='story social-science'><h2>{{title}}</h2>{_BODY}</div>",
    "notices": "<article><h1>{title}</h1><p>{0}<p>Advertisement<p>{1}<p>{fixed}<p>{2}</article>",
    "links": f"<article><h1>{{title}}</h1>{_SHARE}{_BODY}{_SHARE}</article>",
    "bare": f"<div><p>{{fixed}}</div><div><p>{{title}}{_BODY}</div><div><p>All rights</div>",
    "numbered": f"<div class=c1><p>{{fixed}}</div><div class=c2><p>{{title}}{_BODY}</div>"
    "<div class=c3><p>All rights</div>",
    "columns": f"<div class=col-md-8><p>{{title}}{_BODY}</div><div class=col-md-4><p>{{fixed}}",
    "teasers": f"<div class=post><h1>{{title}}</h1>{_BODY}</div><div class=sidebar>{2 * _BODY}",
    "chatter": f"<div class=post><h1>{{title}}</h1>{_BODY}</div><div class=comments>{20 * _BODY}",
}


def make_host_pages(host: str, layout: str) -> list[tuple]:
    rows = []
    for seed in range(12):
        block_specs = enumerate((5, 40, 30, 50), start=10 * seed)
        title, *blocks = (prose(*spec).replace("\n", " ") for spec in block_specs)
        page = layout.format(*blocks, title=title, fixed=prose(999, 300))
        rows.append(
            (f"http://{host}.example.com/{seed}", page, "\n".join([title, *blocks]))
        )
    return rows


def test_host_evidence_overrides_class_name_and_repetition_heuristics(frame):
    rows = [page for case in HOST_LAYOUTS.items() for page in make_host_pages(*case)]
    recipe = (
        "<article><h1>{title}</h1><h2>Ingredients</h2>"
        + _BODY
        + "<h2>Follow</h2><p>{fixed}"
    )
    for url, page, article in make_host_pages("recipes", recipe):
        rows.append((url, page, article.replace("\n", "\nIngredients\n", 1)))
    assert_articles_extracted(frame, rows)


def test_extraction_is_independent_of_host_size_and_page_depth(frame):
    divs = [f"<div class=txt><p>{{title}}{_BODY}{'<div>' * 40}{'</div>' * 40}</div>"]
    divs.append("<div class=blurb><p>{fixed}</div>")
    names = ("".join(letters) for letters in product("bcdfghjklm", repeat=3))
    index_page = "<nav>" + "".join(f"<div class=x{name}>Index</div>" for name in names)
    rows = [("http://large-5.example.com/index", index_page, "")]
    for size, depth in (("small", 5), ("large", 5), ("small", 120)):
        layout, swapped_layout = (
            "<div>" * depth + "".join(order) for order in (divs, divs[::-1])
        )
        host = f"{size}-{depth}"
        rows += (
            make_host_pages(host, layout)[1:]
            + make_host_pages(host, swapped_layout)[:1]
        )
    assert_articles_extracted(frame, rows)


@pytest.mark.parametrize("partitions", [1, 5])
def test_preserves_rare_templates_on_host_with_thousands_of_terms(frame, partitions):
    names = ["x" + "".join(letters) for letters in product("bcdfghjklmn", repeat=3)]
    divs = [f"<div class={name}>Index</div>" for name in names]
    common_layouts = [
        TEMPLATES["semantic"] + f"<nav>{''.join(divs[n::10])}</nav>" for n in range(10)
    ]
    rare_layouts = [TEMPLATES[name] for name in ("obscure", "nameless", "table")]
    rows = [
        (
            f"http://example.com/{seed}",
            *make_site_page(f"<nav id={names[seed]}></nav>{layout}", seed),
        )
        for seed, layout in enumerate(8 * common_layouts + 6 * rare_layouts)
    ]
    pages_df = frame("url string, html string, article string", *rows, rows[-1])
    pages_df = pages_df.repartition(partitions)
    wrappers_df = infer_wrappers(pages_df)
    for url, text, article in collect_sorted(
        extract_main_text(pages_df, wrappers_df), "url", "text", "article"
    ):
        assert text == article, url
    paths = {node.path for _, page, _ in rows for node in parse_elements(page)}
    assert collect_sorted(wrappers_df, "path") == sorted(zip(paths)) and len(
        paths
    ) > len(names)


def test_split_wrapper_extracts_articles_from_all_templates(frame):
    rows = [
        (f"https://{name}.example.com/{seed}", *make_site_page(template, seed))
        for name, template in TEMPLATES.items()
        for seed in range(30)
    ]
    pages_df = frame(
        "url string, html string, article string", *rows, (None, None, "")
    ).repartition(5)
    result_df = extract_main_text(pages_df, max_wrapper_bytes=0)
    assert collect_sorted(result_df, "url", "text") == collect_sorted(
        pages_df, "url", "article"
    )


def test_page_texts_job_extracts_article_from_every_sample_page(
    spark, larger_sample_dir
):
    def extract_article(page: str) -> str:
        inner_html = (
            page.partition("<article>")[2].partition("</article>")[0].replace("<b>", "")
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_pages(spark, larger_sample_dir).collect()
    expected = sorted(
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in pages
    )
    assert collect_sorted(jobs.page_texts(spark, larger_sample_dir)) == expected


def test_deep_nesting_preserves_element_roles_and_end_tags(frame):
    body = prose(1, 60).replace("\n", " ")
    boilerplate = (
        "<nav>Menu</nav><div class=ad>Buy</div><div class=comments><p>Nice</div>"
    )
    container_tags = (
        "<section><blockquote><figure><center><details><table><tr><td><ul><li><dl><dd>"
    )
    cases = {container_tags * 500 + "deep": "deep"}
    for depth in (95, 120, 3000):
        start_tags = "<div>" * depth
        end_tags = "</div>" * depth
        for page in (
            f"{start_tags}<div class=a><h1>Title</h1><p>{body}</p>{boilerplate}<p>End</div><div>Other",
            f"<div class=a><h1>Title</h1><p>{body}</p>{start_tags}{boilerplate}{end_tags}<p>End</div>",
            f"{start_tags}<article><h1>Title</h1><p>{body}<footer>{start_tags}Menu{end_tags}</footer><p>End",
        ):
            cases[page] = f"Title\n{body}\nEnd"
    rows = [(n, f"http://{n}.example.com", page) for n, page in enumerate(cases)]
    assert (
        dict(collect_sorted(extract_main_text(frame(PAGES, *rows)), "html", "text"))
        == cases
    )


def test_extracts_expected_text_from_edge_case_pages(frame):
    cases = {
        None: "",
        "": "",
        "plain 1 < 2": "plain 1 < 2",
        "<nav>menu</nav><article> </article><footer>end</footer>": "",
        "<div class=sidebar><div><h3>About</h3><p>one<p>two</div></div>": "",
        "<form><h2>Sign in</h2><p>Name<p>Password</form>": "",
        "<article></article><div class=post-comments><div><h4>Ann</h4><p>one<p>two": "",
        "<P>A&amp;amp;B &lt;i&gt; &#x1F600;&nbsp;\n\tC<i>d</i>": "A&amp;B <i> 😀 Cd",
        '<title>t</title><script>a="</p>"</script><!-- <p>x --><p title="a>b">one': "one",
        "<p>one<br>two": "one\ntwo",
        "<p>a<span hidden>b<span>c</span>d</span> e<button>f</button><img class=ad> g": "a e g",
        "</div></p><p>kept<style>p{}": "kept",
        "<p>kept<a href='": "kept",
        "<svg><title/></svg><p>one<iframe src='x' /><!--><p>two<!-- x --!>": "one\ntwo",
        f"<p>&#{'9' * 5000};": "�",
        "<div>" * 5000 + "deep": "deep",
        "<article>" + "<p>long" * 50_000: "\n".join(["long"] * 50_000),
    }
    rows = [(n, f"http://{n}.example.com", page) for n, page in enumerate(cases)]
    duplicate_page = "<article><h1>Same</h1><p>Every time</p></article>"
    cases[duplicate_page] = "Same\nEvery time"
    pages_df = with_conflicting_columns(
        frame(PAGES, *rows, *[(None, None, duplicate_page)] * 5)
    )
    actual = extract_main_text(pages_df).collect()
    assert len(actual) == len(rows) + 5
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        assert row.text == cases[row.html]


@pytest.mark.parametrize("partitions", [1, 16])
def test_infers_one_wrapper_per_host_from_all_its_pages(spark, partitions):
    pages_df = spark.range(0, 1500, 1, partitions).selectExpr(
        "if(id % 3 = 0, 'hot.example.com', concat('h', id % 600, '.example.com')) AS url",
        "concat('<p>', id) AS html",
    )
    roots = infer_wrappers(pages_df).filter("path = 0").collect()
    counts = [(row.host, Term.from_json(row.part).count) for row in roots]
    assert sorted(counts) == collect_sorted(pages_df.groupBy("url").count())


def test_empty_input_returns_no_rows(frame):
    assert extract_main_text(frame(PAGES)).select("text").collect() == []
