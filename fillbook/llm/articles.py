"""Main content extraction: separate the article from teasers, ads and comments in a page's non-template content."""

from collections import Counter

from fillbook.llm.dom import PROSE_TAGS, Block, Element, Page


def get_content_blocks(page: Page) -> list[Block]:
    """Return the blocks outside boilerplate elements.

    An element flagged only by its name is kept if it contains the headline or the main element and
    most of the page's text, as wrappers such as ``<div class="with-sidebar">`` do.
    """
    text_lengths: Counter[Element] = Counter()
    for block in page.blocks:
        text_lengths[block.element] += block.unlinked
    main_containers = set()
    for element in reversed(page.elements[1:]):
        text_lengths[element.parent] += (
            0 if element.furniture else text_lengths[element]
        )
        if element in main_containers or element.tag in ("h1", "main"):
            main_containers |= {element, element.parent}

    total_length = text_lengths[page.elements[0]]
    dropped = set()
    for element in page.elements:
        is_content_wrapper = (
            element in main_containers and 2 * text_lengths[element] > total_length
        )
        if (
            element.furniture
            or element.parent in dropped
            or (element.suspect and not is_content_wrapper)
        ):
            dropped.add(element)
    return [block for block in page.blocks if block.element not in dropped]


def select_article_blocks(blocks: list[Block], weights: list[float]) -> list[Block]:
    """Return the article's blocks, given the amount of non-template text in each block as ``weights``.

    The article body is the container with the highest total paragraph weight, preferring containers in an
    ``<article>`` that has a headline. The article is the ``<article>`` enclosing the body. If there is none,
    it spans from the headline preceding the body to the last container of the same kind as the body.
    """
    if not blocks:
        return []
    paths = {block.element: block.element.lineage() for block in blocks}
    headline_paths = [
        paths[block.element] for block in blocks if block.element.tag == "h1"
    ]
    headlined_articles = {
        element
        for path in headline_paths
        for element in path
        if element.tag == "article"
    }
    scores: Counter[Element] = Counter()
    for block, weight in zip(blocks, weights):
        if not headlined_articles or not headlined_articles.isdisjoint(
            paths[block.element]
        ):
            scores[
                next(
                    node
                    for node in reversed(paths[block.element])
                    if node.tag not in PROSE_TAGS
                )
            ] += weight

    body_path = max(scores, key=scores.__getitem__).lineage()
    article_elements = [element for element in body_path if element.tag == "article"]
    if not article_elements:
        last = max(
            i for i, block in enumerate(blocks) if body_path[-1] in paths[block.element]
        )
        prior_headlines = [
            paths[block.element]
            for block in blocks[: last + 1]
            if block.element.tag == "h1"
        ]
        article_elements = _find_article_elements(
            body_path, prior_headlines[-1] if prior_headlines else body_path
        )
    selected = set(article_elements)
    return [block for block in blocks if not selected.isdisjoint(paths[block.element])]


def _find_article_elements(
    body_path: list[Element], headline_path: list[Element]
) -> list[Element]:
    """Return the elements of an article that has no ``<article>`` tag. Both paths start at the root."""
    common_depth = sum(a is b for a, b in zip(body_path, headline_path))
    if len(body_path) == 1 or common_depth == len(body_path) < len(headline_path):
        return body_path[-1:]
    depth = min(common_depth, len(body_path) - 1)
    body = body_path[depth]
    siblings = body_path[depth - 1].children
    # Generic containers give no hint of their purpose, so only sections and named containers match their siblings.
    specific = body.tag == "section" or body.label != body.tag or not body.children
    matches = [
        i
        for i, sibling in enumerate(siblings)
        if sibling is body or (specific and sibling.label == body.label)
    ]
    first = min(
        siblings.index(headline_path[depth]) if depth < len(headline_path) else 0,
        matches[0],
    )
    last = matches[-1]
    while (
        depth > 1 and last + 1 < len(siblings) and siblings[last + 1].tag in PROSE_TAGS
    ):
        last += 1
    return siblings[first : last + 1]
