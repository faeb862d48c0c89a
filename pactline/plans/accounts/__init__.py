"""Partner account classification, company hierarchy and duplicate detection."""
