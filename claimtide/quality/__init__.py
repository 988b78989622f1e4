"""Data quality expectations and the jobs that evaluate, record and enforce them."""
