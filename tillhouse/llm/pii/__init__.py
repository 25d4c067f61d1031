"""PII detection: find candidate spans by regex, score them with boosted trees and apply thresholds."""
