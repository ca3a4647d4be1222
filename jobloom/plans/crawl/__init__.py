"""Extract links, text and job openings from pages crawled from company career sites."""
