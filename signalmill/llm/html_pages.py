"""Lenient HTML parser that builds a tree of layout branches and their text blocks. Accepts any input."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

# HTML elements grouped by their effect on text layout, and the role and class keywords that indicate boilerplate.
BRANCH_TAGS = frozenset(
    "article aside dialog div footer form header main menu nav ol section table td ul".split()
)
BLOCK_TAGS = BRANCH_TAGS | frozenset(
    "address blockquote br caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
    "legend li p pre summary tbody tfoot th thead tr".split()
)
NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply search share sidebar social "
    "sponsor sponsored subscribe toolbar".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*+>|\Z)
           | (/?[a-z](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
# Class names such as has-sidebar or tag-social describe an element's context or topic, not its role.
MODIFIER_CLASS_NAME = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)
# The page-specific numeric suffix in a name such as post-1234.
NUMBERING = re.compile(r"(?<=[-_])\d+\b")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
OVERLONG_REFERENCE = re.compile(r"&#\d{64,};?")


class Tag(NamedTuple):
    name: str
    is_end: bool
    label: str = ""
    is_furniture: bool = False
    is_header: bool = False
    is_unread: bool = False
    is_link: bool = False
    is_empty: bool = False


@dataclass(slots=True)
class Branch:
    """A node in the layout tree. ``step`` is a path segment that is unique among siblings and stable across pages."""

    parent: int
    step: str
    tag: Tag
    children: dict[str, int] = field(default_factory=dict)
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False


class _OpenElement(NamedTuple):
    name: str
    branch: int
    in_link: bool
    is_unread: bool
    block: str


@lru_cache(maxsize=2**12)
def _parse_tag(source: str) -> Tag:
    (name, *_), *matches = ATTRIBUTE.findall(source)
    name = name.lower()
    attributes = {key.lower(): "".join(value) for key, *value in matches}
    raw_label = " ".join(attributes.get(key, "") for key in ("id", "class", "role"))
    words = re.findall(
        "[a-z]+",
        MODIFIER_CLASS_NAME.sub(
            "", re.sub("(?<=[a-z])(?=[A-Z])", "-", raw_label).lower()
        ),
    )
    is_boilerplate = name in BOILERPLATE_TAGS or (
        name != "main" and not BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    is_hidden = "hidden" in attributes or bool(
        HIDDEN_STYLE.search(attributes.get("style", "").lower())
    )
    return Tag(
        name,
        is_end=source.startswith("/"),
        label=NUMBERING.sub("", raw_label).strip(),
        is_furniture=is_boilerplate,
        is_header=(name == "header" or "header" in words)
        and ARTICLE_KEYWORDS.isdisjoint(words),
        is_unread=is_hidden
        or name in IGNORED_TAGS
        or (is_boilerplate and name not in BLOCK_TAGS),
        is_link=name == "a" and "href" in attributes,
        is_empty=name in NON_NESTING_TAGS or (name == "svg" and source.endswith("/")),
    )


class Page:
    """A parsed HTML page.

    ``branches`` lists parents before children, starting with the root. ``blocks`` contains ``(branch index, text)``
    pairs in document order.
    """

    def __init__(self, source: str):
        self.branches = [Branch(-1, "", Tag("body", False))]
        self.blocks: list[tuple[int, str]] = []
        self._stack = [_OpenElement("", 0, False, False, "")]
        self._open_names = Counter()
        self._siblings = Counter()
        self._pieces = []
        parts = MARKUP.split(source)
        self._add_text(parts[0].removeprefix("\ufeff"))
        for markup, text in zip(parts[2::3], parts[3::3]):
            if markup:
                tag = _parse_tag(markup)
                if tag.name in BLOCK_TAGS:
                    self._end_block()
                if tag.is_end:
                    self._close(tag.name)
                else:
                    self._open(tag)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_unread:
            self._pieces.append(
                html.unescape(OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if element.in_link and element.block != "h1":
                self.branches[element.branch].link_chars += len(
                    self._pieces[-1].strip()
                )

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[-1]
            self.blocks.append((element.branch, text))
            self.branches[element.branch].chars += len(text)
            self.branches[element.branch].has_title |= element.block == "h1"
        self._pieces.clear()

    def _open(self, tag: Tag) -> None:
        is_block = tag.name in BLOCK_TAGS
        while is_block and (
            (block := self._stack[-1].block) == "p"
            or block in IMPLICITLY_CLOSED_TAGS.get(tag.name, ())
        ):
            self._close(block)
        if tag.is_empty:
            return
        _, branch, in_link, is_ignored, block = self._stack[-1]
        is_data_cell = tag.name == "td" and self._open_names["article"]
        if is_block and (tag.label or (tag.name in BRANCH_TAGS and not is_data_cell)):
            branch = self._branch_under(branch, tag)
        block = tag.name if is_block else block
        self._stack.append(
            _OpenElement(
                tag.name,
                branch,
                in_link or tag.is_link,
                is_ignored or tag.is_unread,
                block,
            )
        )
        self._open_names[tag.name] += 1

    def _close(self, name: str) -> None:
        """Close an element and its unclosed descendants. An inline end tag cannot close a block element."""
        while self._open_names[name] and (
            name in BLOCK_TAGS or self._stack[-1].name not in BLOCK_TAGS
        ):
            closed = self._stack.pop().name
            self._open_names[closed] -= 1
            if closed == name:
                break

    def _branch_under(self, parent: int, tag: Tag) -> int:
        """Get or create the child branch for ``tag`` and return its index.

        Containers are distinguished by sibling order, while paragraphs with the same label share one branch.
        """
        step = f"{tag.name} {tag.label}"
        if tag.name in BRANCH_TAGS:
            self._siblings[parent, step] += 1
            step = f"{step} {self._siblings[parent, step]}"
        branch = self.branches[parent].children.setdefault(step, len(self.branches))
        if branch == len(self.branches):
            self.branches.append(Branch(parent, step, tag))
        return branch
