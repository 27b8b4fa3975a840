"""Markup heuristics for separating main content from boilerplate within a single page."""

from enum import IntEnum

from signalmill.llm.html_pages import Branch, Page

# Shorter text after a title may be just a byline or summary rather than the article body.
MIN_ARTICLE_CHARS = 300


class ContentPriority(IntEnum):
    """Priority of a branch. Only the highest-priority branches on a page can contain its main content."""

    FURNITURE = 0
    PLAIN = 1
    IN_MAIN = 2
    IN_ARTICLE = 3


def _assign_priorities(branches: list[Branch]) -> list[ContentPriority]:
    """Assign each branch a priority based on its tag and ancestors.

    A ``div`` or ``form`` containing the title and most of the text is treated as a wrapper, regardless of its label.
    """
    chars = [branch.chars for branch in branches]
    has_title = [branch.has_title for branch in branches]
    for i in range(len(branches) - 1, 0, -1):
        chars[branches[i].parent] += chars[i]
        has_title[branches[i].parent] |= has_title[i]
    priorities = [ContentPriority.PLAIN]
    for i, branch in enumerate(branches[1:], 1):
        inherited = priorities[branch.parent]
        tag = branch.tag
        is_wrapper = (
            tag.name in ("div", "form") and has_title[i] and 2 * chars[i] > chars[0]
        )
        is_boilerplate = not is_wrapper and (
            tag.is_furniture or (tag.is_header and inherited == ContentPriority.PLAIN)
        )
        tag_priority = {
            "main": ContentPriority.IN_MAIN,
            "article": ContentPriority.IN_ARTICLE,
        }.get(tag.name, ContentPriority.PLAIN)
        priorities.append(
            ContentPriority.FURNITURE
            if is_boilerplate or inherited == ContentPriority.FURNITURE
            else max(inherited, tag_priority)
        )
    return priorities


def _demote_teasers(
    page: Page, priorities: list[ContentPriority]
) -> list[ContentPriority]:
    """Mark untitled articles (teasers or comments) as boilerplate.

    Applies only if they follow titled content at least as long as both their combined text and ``MIN_ARTICLE_CHARS``.
    """
    branches = page.branches
    has_title = [
        branch.has_title and priority > ContentPriority.FURNITURE
        for branch, priority in zip(branches, priorities)
    ]
    subtree_has_title = has_title.copy()
    is_teaser = [False]
    for i in range(len(branches) - 1, 0, -1):
        subtree_has_title[branches[i].parent] |= subtree_has_title[i]
    for i, branch in enumerate(branches[1:], 1):
        is_teaser.append(
            is_teaser[branch.parent]
            or (branch.tag.name == "article" and not subtree_has_title[i])
        )
    article_chars = teaser_chars = 0
    for i, text in page.blocks:
        if priorities[i] == ContentPriority.FURNITURE:
            continue
        if is_teaser[i]:
            teaser_chars += len(text)
        elif not teaser_chars and (article_chars or has_title[i]):
            article_chars += len(text)
    if article_chars < max(MIN_ARTICLE_CHARS, teaser_chars):
        return priorities
    return [
        ContentPriority.FURNITURE if teaser else priority
        for teaser, priority in zip(is_teaser, priorities)
    ]


def _find_article_branch(branches: list[Branch], weights: list[float]) -> int:
    """Return the index of the lowest common ancestor of the titles and the longest weighted text.

    Returns its parent instead if it is one of several matching sections, or the root if no title has a nonzero weight.
    """
    indices = {
        i for i, branch in enumerate(branches) if branch.has_title and weights[i]
    }
    if not indices:
        return 0
    indices.add(max(range(len(branches)), key=lambda i: weights[i] * branches[i].chars))
    for i in range(len(branches) - 1, 0, -1):
        if i in indices and len(indices) > 1:
            indices.remove(i)
            indices.add(branches[i].parent)
    ancestor = indices.pop()
    parent = branches[ancestor].parent
    tag = branches[ancestor].tag
    num_matching = sum(
        branch.parent == parent and branch.tag == tag for branch in branches
    )
    return (
        parent
        if num_matching > 1 and (tag.label or tag.name == "section")
        else ancestor
    )


def compute_markup_weights(page: Page) -> list[float]:
    """Return each branch's main-content weight: one minus its link density, or 0 for boilerplate.

    Boilerplate covers elements marked as such, teasers, and everything outside ``article`` if the page has one. On
    other pages it covers everything outside ``main`` or outside the element containing the title and the longest text.
    """
    branches = page.branches
    priorities = _demote_teasers(page, _assign_priorities(page.branches))
    max_priority = max(priorities)
    weights = [
        (
            max(0.0, 1 - branch.link_chars / branch.chars)
            if branch.chars and priority == max_priority
            else 0.0
        )
        for branch, priority in zip(branches, priorities)
    ]
    content_indices = {
        (
            0
            if max_priority == ContentPriority.IN_ARTICLE
            else _find_article_branch(branches, weights)
        )
    }
    for i, branch in enumerate(branches):
        if branch.parent in content_indices:
            content_indices.add(i)
    return [weight * (i in content_indices) for i, weight in enumerate(weights)]
