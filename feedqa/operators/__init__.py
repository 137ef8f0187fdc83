"""Table operators: failing rows, one-pass counts and samples, profiles, landing analytics and checked joins."""
