"""Pure Python reference implementations for results that cannot be expressed in SQL."""

from collections import Counter


def groups_of(edges):
    """Return the connected components of the undirected graph defined by ``edges``."""
    component_by_node = {}
    for a, b in edges:
        component = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(component, component))
    return set(component_by_node.values())


def page_ranks(nodes, edges, iterations, damping):
    """Compute PageRank by power iteration, counting every occurrence of a duplicate edge."""
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores
