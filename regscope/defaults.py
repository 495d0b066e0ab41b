"""Default parameters shared by the queries.

Each value is a keyword argument of the query functions; these are only the
defaults used when the caller does not pass one.
"""

# Accounts whose modules are the registry's own, left out of community metrics.
EXCLUDED_OWNERS = ("vendorhq",)

# Host of the public code hosting service that module sources point at.
CODE_HOST = "githost.example"

# Prefix of the registry's module pages; a module's page is prefix + owner/name.
MODULE_URL = "https://registry.example/modules/"

# Value recorded for a dependency-file option that is computed rather than literal.
COMPUTED_VALUE = "#<programmatically generated via ruby code>"

# Default number of rows in top-k reports.
TOP_K = 20
