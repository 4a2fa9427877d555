"""Business logic as DataFrame transformations: cleaning, marts, checks, reports."""
