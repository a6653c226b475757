"""Named fleet reports composed from the operators, each a function of (session, data folder)."""
