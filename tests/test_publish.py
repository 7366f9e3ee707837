"""Fresh classifier and tagger results reach the vault unchanged."""

from __future__ import annotations

from feedlens import jobs


def test_published_lists_equal_the_results_they_came_from(spark, sf0001):
    published = jobs.publish_entry_topics(spark, sf0001).collect()
    found = {(r.provenance, r.entry_id, r.content_type): (r.topics, r.scores) for r in published}
    assert len(found) == len(published)
    classified = jobs.classify_entries_hashed(spark, sf0001).collect()
    tagged = jobs.tag_entries_from_replies(spark, sf0001).collect()
    assert len(found) == 3 * len(classified) + len(tagged)
    for r in classified:
        assert found["taxonomy", r.entry_id, "feed_title"] == (r.related_topic_with_title, r.prediction_score_title)
        assert found["taxonomy", r.entry_id, "feed_content"][0] == (r.related_topic_with_content or [])
    for r in tagged:
        assert found["general", r.entry_id, "feed_title"] == (r.related_topic_with_title, None)
    titles = {r.content for r in spark.table("general_topics_view").collect()}
    assert titles == {r.feed_title or "" for r in tagged}
