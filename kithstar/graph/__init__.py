"""Graph algorithms for the friendship network and the links between reviewers."""
