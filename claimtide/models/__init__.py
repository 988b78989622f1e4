"""Models trained on the Silver layer to score claims, members and providers."""
