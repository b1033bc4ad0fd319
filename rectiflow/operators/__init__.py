"""DataFrame operators: ReLU, matrix generation, latest-version selection, size-checked joins,
layout conversions, exact sums and audits."""
