"""DataFrame-to-DataFrame operators; each one is a declarative plan that Catalyst optimises."""
