"""Demo shop defaults for the built-in queries. Jobs take these values as arguments."""

from datetime import date

TODAY = date(2026, 6, 12)

# Dummy secret for the demo shop's webhook deliveries; not a real credential.
SIGNING_SECRET = "demo-signing-secret"
