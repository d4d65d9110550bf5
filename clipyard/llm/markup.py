"""Tokenize HTML into a well-nested stream of block-level tokens.

Inline markup is dropped, missing end tags are inserted and unmatched ones are ignored. The
tokenizer accepts any string and runs in linear time.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from html import unescape

OPEN, CLOSE, TEXT = "open", "close", "text"

# Element roles, inferred from tag and attributes: regular content (PLAIN), likely boilerplate
# (SUSPECT), likely ads or comments, whose text varies like article text (CHATTER), and explicit
# boilerplate (FURNITURE).
PLAIN, SUSPECT, CHATTER, FURNITURE = range(4)

# Replaces each run of digits in a label.
NUMBER_PLACEHOLDER = "#"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text content elements, as opposed to page layout elements.
PROSE_TAGS = HEADING_TAGS | set(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption".split()
)

_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_SUSPECT_TAGS = frozenset("header form fieldset".split())
_LAYOUT_TAGS = frozenset(
    "div section article main center hgroup address details summary"
    " table thead tbody tfoot tr td th".split()
)
_TABLE_HEADER_TAGS = frozenset("thead tr th".split())
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _SUSPECT_TAGS | _LAYOUT_TAGS
_BREAK_TAGS = frozenset("br hr".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "button select label option svg canvas video audio object".split()
)

# Maps a start tag to (open tags it implicitly closes, scope tags that bound the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# If left unclosed, these are implicitly closed when the main content starts.
_PREAMBLE_TAGS = frozenset("nav header menu".split())
MAIN_TAGS = frozenset("article main".split())

# Keywords in a class, id or role that indicate ads, comments and other boilerplate.
_ADVERT_WORDS = frozenset("""
    ad ads adsbygoogle advert adverts advertisement advertising promo promotion sponsor sponsored
    werbung publicite publicidad
    """.split())
_AD_OR_COMMENT_WORDS = _ADVERT_WORDS | set(
    "comment comments reply replies respond discussion kommentare commentaires comentarios".split()
)
_BOILERPLATE_WORDS = _AD_OR_COMMENT_WORDS | set("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar search
    header masthead banner footer contentinfo copyright legal
    sidebar side aside complementary widget related recommended trending popular tags
    cookie cookies consent gdpr notice disclaimer alert alertdialog dialog popup modal paywall
    newsletter subscribe signup login share sharing social
    """.split())
# A keyword may be joined to a position prefix, a layout suffix or another keyword, e.g. "mainmenu".
_COMPOUND_NAME_TEMPLATE = (
    "(?:main|site|page|top|bottom|left|right|sub)?(?:{0}){{1,2}}"
    "(?:area|bar|block|box|form|links|list|section|slot|wrapper)?"
)
_AD_OR_COMMENT_NAME_RE = re.compile(
    _COMPOUND_NAME_TEMPLATE.format("|".join(sorted(_AD_OR_COMMENT_WORDS)))
)
_BOILERPLATE_NAME_RE = re.compile(
    _COMPOUND_NAME_TEMPLATE.format("|".join(sorted(_BOILERPLATE_WORDS)))
)
# Comment section headings, and heading prefixes for other boilerplate sections.
_COMMENTS_HEADING_RE = re.compile(
    r"""(?:\d+\ )?(?:(?:reader|user)s?['’]?\ )?
        (?:comments|kommentare|commentaires|comentarios)(?:\ ?\(\d+\))?:?
      | \d+\ (?:comment|reply|replies|responses?)
      | (?:add|leave|post)\ a\ (?:comment|reply)""",
    re.IGNORECASE | re.VERBOSE,
)
_TEASER_HEADINGS = (
    "related",
    "recommended",
    "share this",
    "subscribe",
    "sponsored",
    "trending",
)
# Until a paragraph this long appears, treat a comments heading as a comment count under the title.
_PARAGRAPH_CHARS = 100
# Prefixes of class names that describe an element's state or topic rather than its purpose.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

_TAG_CACHE_SIZE = 4096

_MARKUP_RE = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|template|iframe)(?=[\s/>])(?![^<>]*/>)
        .*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | !(?=--).*?(?:--!?>|\Z)
      | [!?][^>]*(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_ID_RE = re.compile(r"""\sid\s*=\s*(["']?)([^\s"']+)\1""", re.IGNORECASE)
_LETTERS_RE = re.compile(r"[^\W\d_]+")
# A trailing slash that is not part of an unquoted attribute value.
_SELF_CLOSING_RE = re.compile(r"""(?:^|[\s"'])[^\s="']*/$""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS_RE = re.compile(r"\d+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# An out-of-range decimal character reference, which can exceed Python's int conversion limit.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{100,};?")


class _OpenTagStack:
    """Stack of open elements, indexed by tag so that lookups avoid a linear scan."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self._depths: dict[str, list[int]] = defaultdict(list)

    def push(self, tag: str) -> None:
        self._depths[tag].append(len(self.tags))
        self.tags.append(tag)

    def pop(self) -> str:
        self._depths[self.tags[-1]].pop()
        return self.tags.pop()

    def depths(self, tags: Iterable[str], nth: int) -> list[int]:
        """Return the nesting depth of the ``nth`` occurrence of each given tag that is open."""
        return [tag_depths[nth] for tag in tags if (tag_depths := self._depths[tag])]


class Tokenizer:
    """Tokenizes HTML into ``(OPEN, label, role)``, ``(TEXT, text, link_chars)`` and ``CLOSE``.

    A label is an element's tag plus its first class or its id, with digits masked. Text in
    controls, in inline ads and under a heading such as "3 comments" is dropped.
    """

    def __init__(self) -> None:
        self._described: dict[tuple[str, str], tuple[str, int]] = {}

    def tokens(self, html: str) -> Iterator[tuple]:
        return _strip_comment_sections(self._all_tokens(html))

    def _all_tokens(self, html: str) -> Iterator[tuple]:
        parts = _MARKUP_RE.split(html)
        get_content_headings = cache(
            lambda: _find_content_headings(parts[2::5], parts[3::5], parts[5::5])
        )
        text_buffer, link_chars = [parts[0]], 0
        stack = _OpenTagStack()
        open_tags = stack.tags
        unclosed_tags = _find_unclosed_tags(parts[2::5], parts[3::5])
        # Text in inline boilerplate is skipped. skip_block_depth is the block depth where it opened.
        in_link = False
        skip_tag = None
        skip_depth = 0
        skip_block_depth = 0
        for closing, tag, attributes, text in zip(
            *(parts[offset::5] for offset in range(2, 6))
        ):
            tag = tag and tag.lower()
            if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
                if block_text := _normalize_whitespace("".join(text_buffer)):
                    yield TEXT, block_text, min(link_chars, len(block_text))
                text_buffer, link_chars = [], 0
                if tag in _BLOCK_TAGS:
                    n_to_close = _count_elements_to_close(
                        stack, tag, bool(closing), unclosed_tags
                    )
                    for _ in range(n_to_close):
                        yield CLOSE, stack.pop(), None
                    if skip_tag in unclosed_tags or (
                        closing and len(open_tags) < skip_block_depth
                    ):
                        skip_depth = 0
                    skip_block_depth = min(skip_block_depth, len(open_tags))
                    if not closing:
                        stack.push(tag)
                        label, role = self._describe(tag, attributes)
                        id_match = role in (SUSPECT, CHATTER) and _ID_RE.search(
                            attributes
                        )
                        if (
                            id_match
                            and _extract_words(id_match[2]) in get_content_headings()
                        ):
                            label, role = self._describe(
                                tag, attributes.replace(id_match[0], "")
                            )
                        yield OPEN, label, role
                    in_link = in_link and not n_to_close
            elif skip_depth:
                skip_depth += (tag == skip_tag) * (-1 if closing else 1)
            elif (
                tag and not closing and self._describe(tag, attributes)[1] == FURNITURE
            ):
                if tag not in _VOID_TAGS and not _SELF_CLOSING_RE.search(attributes):
                    skip_tag = tag
                    skip_depth = 1
                    skip_block_depth = len(open_tags)
            elif tag == "a":
                in_link = not closing and "href" in attributes.lower()
            if text and not skip_depth:
                text_buffer.append(text)
                link_chars += in_link and len(text)
        if block_text := _normalize_whitespace("".join(text_buffer)):
            yield TEXT, block_text, min(link_chars, len(block_text))
        while open_tags:
            yield CLOSE, stack.pop(), None

    def _describe(self, tag: str, attributes: str) -> tuple[str, int]:
        cached = self._described.get((tag, attributes))
        if cached is None:
            if len(self._described) >= _TAG_CACHE_SIZE:
                self._described.clear()
            cached = self._described[tag, attributes] = _classify_element(
                tag, attributes
            )
        return cached


def _normalize_whitespace(text: str) -> str:
    if "&" in text:
        text = unescape(_OVERLONG_CHAR_REF_RE.sub("�", text))
    return " ".join(text.split())


def _extract_words(text: str) -> tuple[str, ...]:
    return tuple(_LETTERS_RE.findall(text.lower()))


def _find_content_headings(
    slashes: list[str | None], tags: list[str | None], texts: list[str]
) -> set[tuple]:
    """Return the words of each non-boilerplate heading. An id that matches one is an anchor."""
    headings = (
        _normalize_whitespace(text).lower()
        for closing, tag, text in zip(slashes, tags, texts)
        if tag and not closing and tag.lower() in HEADING_TAGS
    )
    return {
        _extract_words(heading)
        for heading in headings
        if not (
            _COMMENTS_HEADING_RE.fullmatch(heading)
            or heading.startswith(_TEASER_HEADINGS)
        )
        and not _BOILERPLATE_NAME_RE.fullmatch("".join(_extract_words(heading)))
    }


def _strip_comment_sections(tokens: Iterable[tuple]) -> Iterator[tuple]:
    """Drop the text of user comment sections, detected by heading regardless of their markup.

    A section ends when the heading's parent closes, or at the next heading of equal or higher rank.
    """
    open_tags: list[str] = []
    after_prose = False
    comments_heading_tag = None
    section_depth = 0
    for token in tokens:
        kind, value, link_chars = token
        if kind == OPEN:
            open_tags.append(tag := value.partition(".")[0])
            if (
                comments_heading_tag
                and tag in HEADING_TAGS
                and tag <= comments_heading_tag
            ):
                comments_heading_tag = None
            after_prose = after_prose and tag != "h1"
        elif kind == CLOSE:
            open_tags.pop()
            if len(open_tags) < section_depth:
                comments_heading_tag = None
        elif comments_heading_tag:
            continue
        elif not open_tags or open_tags[-1] not in HEADING_TAGS:
            after_prose = after_prose or len(value) - link_chars >= _PARAGRAPH_CHARS
        elif after_prose and _COMMENTS_HEADING_RE.fullmatch(value):
            comments_heading_tag = open_tags[-1]
            section_depth = len(open_tags) - 1
            continue
        else:
            after_prose = False
        yield token


def _find_unclosed_tags(slashes: list[str | None], tags: list[str | None]) -> set[str]:
    """Return the tag names that have more start tags than end tags."""
    tag_balance: dict[str, int] = {}
    for (closing, tag), n in Counter(zip(slashes, tags)).items():
        if tag:
            tag_balance[tag.lower()] = tag_balance.get(tag.lower(), 0) + (
                -n if closing else n
            )
    return {tag for tag, n in tag_balance.items() if n > 0}


def _count_elements_to_close(
    stack: _OpenTagStack, tag: str, closing: bool, unclosed_tags: set[str]
) -> int:
    """Return the number of open elements to pop from the stack for a block-level tag."""
    if (
        tag in MAIN_TAGS
        and not closing
        and (preamble_depths := stack.depths(_PREAMBLE_TAGS & unclosed_tags, 0))
    ):
        return len(stack.tags) - min(preamble_depths)
    if closing or tag in _IMPLICIT_CLOSE_RULES:
        tags_to_close, scope_tags = (
            ((tag,), ()) if closing else _IMPLICIT_CLOSE_RULES[tag]
        )
        depths = stack.depths(tags_to_close, -1)
        if depths and max(depths) > max(stack.depths(scope_tags, -1), default=-1):
            return len(stack.tags) - max(depths)
    return int(not closing and stack.tags[-1:] == ["p"])


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    if tag in HEADING_TAGS and not attr_values.get("id", "").isalpha():
        # This id is an anchor slug of the heading text and does not indicate the element's role.
        attr_values.pop("id", None)
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    ).split()
    names = [name for name in names if not name.startswith(_MODIFIER_PREFIXES)]
    label = f"{tag}.{_DIGITS_RE.sub(NUMBER_PLACEHOLDER, names[0])}" if names else tag
    name_words = {
        word.lower() for name in names for word in _NAME_WORD_RE.findall(name)
    }
    name_words.add("".join(_extract_words(attr_values.get("aria-label", ""))))
    if "data-ad-slot" in attr_values or "data-ad-unit" in attr_values:
        name_words.add("ad")
    if tag in _TABLE_HEADER_TAGS:
        name_words.discard("header")

    if "hidden" in attr_values or _HIDDEN_STYLE_RE.search(attr_values.get("style", "")):
        return label, FURNITURE
    if tag not in _BLOCK_TAGS:
        return label, (
            FURNITURE if tag in _CONTROL_TAGS or name_words & _ADVERT_WORDS else PLAIN
        )
    if tag in _BOILERPLATE_TAGS:
        return label, FURNITURE
    if any(map(_AD_OR_COMMENT_NAME_RE.fullmatch, name_words)):
        return label, CHATTER
    if tag in _SUSPECT_TAGS or attr_values.get("aria-hidden") == "true":
        return label, SUSPECT
    return label, (
        SUSPECT if any(map(_BOILERPLATE_NAME_RE.fullmatch, name_words)) else PLAIN
    )
