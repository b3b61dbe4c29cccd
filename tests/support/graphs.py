"""Brute-force reference implementations for edit distance and connected components."""

from os.path import commonprefix


def is_one_edit_apart(left, right):
    """Return whether two strings differ by exactly one insertion, deletion or substitution."""
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    shorter, longer = sorted((left, right), key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def label_connected_components(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
