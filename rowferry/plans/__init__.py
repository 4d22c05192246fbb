"""End-to-end transfers: job files, load modes, hooks, restarts and checks."""
