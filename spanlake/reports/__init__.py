"""Read-only analyses of spans and conversations: quality, cost, reliability and span trees."""
