"""Customer retention, repurchase timing and win-back targeting."""
