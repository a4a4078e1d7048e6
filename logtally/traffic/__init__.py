"""Request audits by route, folder, client and network, plus error, size and navigation analysis."""
