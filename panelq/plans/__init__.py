"""Multi-step workflows built from the operators: the check suite and its report,
fault injection and verification, the investigation record and sweeps."""
