"""Reports on the claim tables for operations, actuaries, network management and audit."""
