"""Tests for the precision and recall of person name detection. The sentences and people are fictional."""

from __future__ import annotations

import re

from millrace.llm.personal_data import find_personal_data, train_span_classifier

# Person names are manually annotated with braces. Some appear in no word list and have no context cue.
LABELLED_TEXT = """
{Priya Raman} and {Wei Zhang} met {Olga Ivanova} at noon.
The Annual Report Of Robert Sample Limited Shows Growth
The ship reached King George Island in May.
Yesterday {Anna van der Meulen} opened the meeting.
Please ask Mr. {Okonkwo} or Ms {Lindqvist} for the key.
{Tendai Moyo} said that the harvest was late.
The prize went to {Maria Elena Lopez Garcia}.
Dear {Ingrid Haugen}, thank you for your letter.
Our Speaker {John F. Exampleson} Explains Modern Gardening
{Siobhan O'Leary} and {Callum McAllister} share an office.
She studied at Thomas Sample University for two years.
The form was signed {Bartholomew Quill} and dated.
{Jean-Luc Perrin} repaired the clock.
We stayed at the Emma Sample Hotel near Victoria Square.
Coach {Radu Popescu} picked the team.
{Kwame Boateng} runs the bakery on Market Street.
How To Grow Red Tomatoes In Small Gardens
My name is {Noor Rahimi} and I live in New South Wales.
Northwind Traders said that sales had risen.
Gestern hat Frau {Brandstätter} angerufen.
{Lucía Fernández} vive en Buenos Aires.
The Supreme Court and the European Central Bank disagree.
A letter from {Hiroshi Mori} arrived on Good Friday.
{Zofia Kowalczyk} plays the cello.
{Minh Nguyen} lent {Deepa Patel} a bicycle.
They flew from San Francisco to Rio de Janeiro.
The Apache Software License applies to Machine Learning tools.
Both {Ahmed bin Salem} and Prof. Dr. {Ute Vogel} were there.
The Peter Pan Collar Is Back In Fashion
{Thandiwe Dlamini} was born near the coast.
""".strip().splitlines()


def parse_labelled_spans(doc_id, line):
    for match_index, match in enumerate(re.finditer("{.*?}", line)):
        yield doc_id, match.start() - 2 * match_index, match.end() - 2 * match_index - 2


def test_exact_span_precision_and_recall_meet_thresholds(corpus):
    docs_df = corpus(
        [
            (doc_id, re.sub("[{}]", "", line))
            for doc_id, line in enumerate(LABELLED_TEXT)
        ]
    )
    spans_df = find_personal_data(docs_df, train_span_classifier(docs_df)).selectExpr(
        "doc_id", "inline(spans)"
    )
    predicted = {
        (row.doc_id, row.start, row.end)
        for row in spans_df.collect()
        if row.kind == "name"
    }
    expected = {
        span
        for doc_id, line in enumerate(LABELLED_TEXT)
        for span in parse_labelled_spans(doc_id, line)
    }
    assert len(predicted & expected) >= 0.8 * len(predicted)
    assert len(predicted & expected) >= 0.85 * len(expected)
